"""Mail-archive jobs over ``mail_files`` (``path``, ``raw`` file text, ``modified``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from strata.context import work_path
from strata.operators import mail as ml
from strata.operators.influence import influence
from strata.sources.files import list_files, read_files, scan_file_tree
from strata.sources.store import append_new, write_table
from strata.sources.tables import read_table

SENT = "sent"

# Declared schema of the mail collection; documents are identified by path.
MAIL_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("message_id", StringType()),
        StructField("from", StringType()),
        StructField("to", ArrayType(StringType())),
        StructField("x_cc", ArrayType(StringType())),
        StructField("x_bcc", ArrayType(StringType())),
        StructField("date", TimestampNTZType()),
        StructField("subject", StringType()),
        StructField("body", StringType()),
    ]
)


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mail_files")


def _mails(spark: SparkSession, base: str) -> DataFrame:
    return ml.good_mails(ml.parse_mails(_files(spark, base)))


def filter_folder(spark: SparkSession, base: str, folder: str = SENT) -> DataFrame:
    return ml.filter_folder(_files(spark, base), folder).select("path")


def parse_mails(spark: SparkSession, base: str) -> DataFrame:
    return ml.parse_mails(_files(spark, base)).drop("reason")


def mail_parse_errors(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine of unparseable mail files and return it."""
    errors = ml.parse_errors(ml.parse_mails(_files(spark, base)))
    return write_table(errors, work_path(spark, "mail_quarantine"))


def load_mails(mails: DataFrame, collection: str) -> DataFrame:
    """Create the mail collection (declared schema) and append mails not yet in it."""
    return append_new(mails.select(*MAIL_SCHEMA.fieldNames()), collection, ["path"], MAIL_SCHEMA)


def load_collection(spark: SparkSession, base: str, folder: str = SENT) -> DataFrame:
    files = ml.filter_folder(_files(spark, base), folder)
    mails = ml.good_mails(ml.parse_mails(files))
    return load_mails(mails, work_path(spark, "mail_collection"))


def mail_sender_volume(spark: SparkSession, base: str, folder: str = SENT) -> DataFrame:
    return ml.sender_volume(ml.filter_folder(_mails(spark, base), folder))


def mail_recipient_edges(spark: SparkSession, base: str) -> DataFrame:
    return ml.recipient_edges(_mails(spark, base))


def mail_influence(spark: SparkSession, base: str, damping: float = 0.85) -> DataFrame:
    """How influential everybody in the archive is: mail from influential senders counts more."""
    return influence(*ml.correspondence(_mails(spark, base)), damping).withColumnRenamed("member", "address")


def mail_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return ml.duplicates(_mails(spark, base))


def mail_subject_search(spark: SparkSession, base: str, needle: str = "Re", folder: str = SENT) -> DataFrame:
    return ml.subject_search(ml.filter_folder(_mails(spark, base), folder), needle)


def mail_thread_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Messages per thread of the mailing-list archive."""
    return ml.thread_sizes(ml.good_mails(ml.parse_mails(read_table(spark, base, "list_mails"))))


def mail_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return ml.keywords(_mails(spark, base), k)


def archive_load(spark: SparkSession, root: str, collection: str, quarantine: str, folder: str = SENT) -> DataFrame:
    """Walk a raw mail tree, read one folder's files, parse, quarantine failures, load the rest."""
    files = read_files(ml.filter_folder(list_files(spark, root), folder), root)
    parsed = ml.parse_mails(files, raw="content")
    write_table(ml.parse_errors(parsed), quarantine)
    return load_mails(ml.good_mails(parsed), collection)


def scan_tree(spark: SparkSession, root: str) -> DataFrame:
    return scan_file_tree(spark, root)
