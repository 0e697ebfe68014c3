"""Loading and decoding the log tables of a folder, shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import records as R
from ledgerwatch.schemas import ACCOUNT_LOG, OFFSET_COMMITS, TRANSACTION_LOG
from ledgerwatch.sources.logs import distinct_records, read_commits, read_log, spread, table_path


def transaction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, TRANSACTION_LOG))


def account_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, ACCOUNT_LOG))


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_commits(spark, table_path(tables_dir, OFFSET_COMMITS))


def decoded_transactions(spark: SparkSession, tables_dir: str, keep_value: bool | str = False,
                         only: Column | None = None) -> DataFrame:
    """Each distinct transaction record decoded once, or those that meet the condition ``only``.

    Decoding is row-wise, so it runs before copies are removed and the
    shuffle that removes them carries typed columns, not raw payloads.  Copies
    are equal, so the condition is applied before that shuffle too.
    """
    rows = R.decode_transactions(spread(transaction_log(spark, tables_dir)), keep_value)
    return distinct_records(rows if only is None else rows.where(only))


def decoded_accounts(spark: SparkSession, tables_dir: str, keep_value: bool = False) -> DataFrame:
    return distinct_records(R.decode_accounts(spread(account_log(spark, tables_dir)), keep_value))


def screenable(spark: SparkSession, tables_dir: str, only: Column | None = None) -> DataFrame:
    """Transactions that screening joins (usable amount, non-null key)."""
    return R.screenable_transactions(decoded_transactions(spark, tables_dir, only=only))


def versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account versions: tombstones and valid profiles with a key."""
    return R.account_versions_of(decoded_accounts(spark, tables_dir))


def probe_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and record time of every transaction record, read without payloads.

    A superset of the screened transactions' keys and times, at the cost of a
    two-column scan; the as-of join uses it to know which (account, hour)
    buckets need the profile carried in from earlier hours.
    """
    return transaction_log(spark, tables_dir).select("key", "timestamp")



# DuckDB SQL restating the decoding rules over the raw tables, used as common
# table expressions by the reference SQL of the jobs (test oracles).
PLAIN_DECIMAL_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _json_number_sql(field: str) -> str:
    t = f"json_type(jv, '$.{field}')"
    s = f"json_extract_string(jv, '$.{field}')"
    return (f"CASE WHEN is_object AND {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract(jv, '$.{field}') AS DOUBLE) "
            f"WHEN is_object AND {t} = 'VARCHAR' AND regexp_full_match({s}, {PLAIN_DECIMAL_SQL}) "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def _json_string_sql(field: str) -> str:
    return (f"CASE WHEN is_object AND json_type(jv, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(jv, '$.{field}') END AS {field}")


DECODED_TRANSACTIONS_SQL = f"""
txn_raw AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM transaction_records),
txn_jv AS (SELECT *, CASE WHEN json_valid(value) THEN value ELSE 'null' END AS jv FROM txn_raw),
txn_obj AS (SELECT *, coalesce(value IS NOT NULL AND json_type(jv) = 'OBJECT', false)
                      AS is_object FROM txn_jv),
txn_num AS (SELECT *, {_json_number_sql("amount")} AS amount0,
                   CASE WHEN is_object AND json_type(jv, '$.unixTime') IN ('UBIGINT', 'BIGINT')
                        THEN TRY_CAST(json_extract(jv, '$.unixTime') AS BIGINT)
                        WHEN is_object AND json_type(jv, '$.unixTime') = 'VARCHAR'
                             AND regexp_full_match(json_extract_string(jv, '$.unixTime'), '[0-9]+')
                        THEN TRY_CAST(json_extract_string(jv, '$.unixTime') AS BIGINT) END AS unixTime
            FROM txn_obj),
dec_txn AS (
  SELECT "partition", "offset", "timestamp", key, value, is_object,
         {_json_string_sql("transactionId")}, {_json_string_sql("accountNumber")},
         CASE WHEN isfinite(amount0) THEN amount0 END AS amount,
         {_json_string_sql("transactionType")}, unixTime, {_json_string_sql("dateTime")},
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT is_object THEN 'malformed_json'
              WHEN coalesce(json_type(jv, '$.amount'), 'NULL') = 'NULL' THEN 'missing_amount'
              WHEN amount0 IS NULL OR NOT isfinite(amount0) THEN 'bad_amount' END AS reason
  FROM txn_num)
"""

DECODED_ACCOUNTS_SQL = f"""
acct_raw AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM account_records),
acct_jv AS (SELECT *, CASE WHEN json_valid(value) THEN value ELSE 'null' END AS jv FROM acct_raw),
acct_obj AS (SELECT *, coalesce(value IS NOT NULL AND json_type(jv) = 'OBJECT', false)
                       AS is_object FROM acct_jv),
acct_num AS (SELECT *, {_json_number_sql("riskScore")} AS risk0, {_json_number_sql("transactionLimit")} AS limit0
             FROM acct_obj),
dec_acct AS (
  SELECT "partition", "offset", "timestamp", key, value, value IS NULL AS deleted,
         {_json_string_sql("accountNumber")},
         CASE WHEN isfinite(risk0) THEN risk0 END AS riskScore,
         CASE WHEN isfinite(limit0) THEN limit0 END AS transactionLimit,
         CASE WHEN value IS NULL THEN NULL
              WHEN NOT is_object THEN 'malformed_json'
              WHEN coalesce(json_type(jv, '$.riskScore'), 'NULL') = 'NULL' THEN 'missing_risk'
              WHEN risk0 IS NULL OR NOT isfinite(risk0) THEN 'bad_risk' END AS reason
  FROM acct_num),
versions AS (SELECT key, "partition", "offset", "timestamp", deleted, riskScore, transactionLimit
             FROM dec_acct WHERE key IS NOT NULL AND (deleted OR reason IS NULL)),
screenable AS (SELECT "partition", "offset", "timestamp", key AS accountNumber, transactionId, amount,
                      transactionType, unixTime, dateTime, key
               FROM dec_txn WHERE reason IS NULL AND key IS NOT NULL),
inforce AS (
  SELECT t."partition", t."offset",
         arg_max({{'deleted': v.deleted, 'riskScore': v.riskScore, 'transactionLimit': v.transactionLimit,
                  'account_offset': v."offset"}}, {{'ts': v."timestamp", 'o': v."offset", 'p': v."partition"}}) AS a
  FROM screenable t JOIN versions v ON v.key = t.key AND v."timestamp" <= t."timestamp"
  GROUP BY t."partition", t."offset"),
joined_asof AS (
  SELECT t."partition", t."offset", t."timestamp", t.accountNumber, t.transactionId, t.amount, t.transactionType,
         t.unixTime, t.dateTime, a.riskScore AS riskScore, a.transactionLimit AS transactionLimit,
         a.account_offset AS account_offset
  FROM screenable t JOIN inforce USING ("partition", "offset") WHERE NOT a.deleted),
final_profiles AS (
  SELECT key, arg_max({{'deleted': deleted, 'riskScore': riskScore, 'transactionLimit': transactionLimit,
                       'offset': "offset", 'timestamp': "timestamp"}}, {{'o': "offset", 'p': "partition"}}) AS f
  FROM versions GROUP BY key)
"""


def with_decoded(select_sql: str) -> str:
    """Prefix a SELECT over the decoded views (dec_txn, dec_acct, versions, joined_asof, ...) with their CTEs."""
    return "WITH " + DECODED_TRANSACTIONS_SQL.strip() + ",\n" + DECODED_ACCOUNTS_SQL.strip() + "\n" + select_sql
