"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes all documents that the one before kept and returns the same columns; the
last returns the packed pieces. Between stages the documents are a Parquet table, so a
lost executor costs at most the work of one stage. Documents are told apart by id and text,
so missing and repeated ids are no matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualiflow.llm.line_spread import remove_spread_lines
from qualiflow.llm.minhash import near_duplicates
from qualiflow.llm.mixing import mixed_documents
from qualiflow.llm.packing import pack
from qualiflow.llm.quality import judge_quality
from qualiflow.llm.queries import table, tokenizer_file
from qualiflow.llm.staging import kept, row_places

#: Documents that are packed along the curve together; the training order holds from one
#: such window to the next.
WINDOW = 10_000
#: Windows at least, so that repeats of a document, which the mix spreads over the run, never
#: share one.
LEAST_WINDOWS = 16


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and are no outliers among their kind."""
    rows = _named(docs)
    good = judge_quality(rows, id_col="_row").where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(good, "_row", "left_semi").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that ten or more sources share; those left empty go."""
    cleaned = remove_spread_lines(_named(docs), min_sites=10, id_col="_row")
    left = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    rows = _named(docs)
    first = near_duplicates(rows, percent=80, id_col="_row").where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often, and in the order, that the mix of sources takes them."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token sequences of length 1024, in the order that the mix gave the documents."""
    placed = row_places(docs, "_place")
    count = docs.count()
    window = F.floor(F.col("_place") * max(LEAST_WINDOWS, count // WINDOW) / max(count, 1))
    return pack(placed, tokenizer_file(), length=1024, end_id=0, window=window)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_near_duplicates),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
