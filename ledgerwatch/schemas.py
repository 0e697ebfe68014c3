"""Schemas shared by every job: the log envelope and the decoded records."""

from pyspark.sql import types as T

# The columns of a keyed log record, as a log source delivers them with key and
# value cast to strings.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]

# Payload fields of a transaction and of an account profile.
TRANSACTION_FIELDS = ("transactionId", "accountNumber", "amount", "transactionType", "unixTime", "dateTime")
ACCOUNT_FIELDS = ("accountNumber", "riskScore", "transactionLimit")

# Typed transaction columns carried through screening.
TRANSACTION_COLUMNS = [
    "partition",
    "offset",
    "timestamp",
    "accountNumber",
    "transactionId",
    "amount",
    "transactionType",
    "unixTime",
    "dateTime",
]

# Log table names inside a tables folder.
TRANSACTION_LOG = "transaction_records"
ACCOUNT_LOG = "account_records"
OFFSET_COMMITS = "offset_commits"

TOPIC_OF_TABLE = {TRANSACTION_LOG: "transaction", ACCOUNT_LOG: "account_info"}
