"""Ready-made jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import new_folder
from .binary_codes import linked_vectors
from .line_spread import remove_spread_lines
from .minhash import near_duplicates
from .mixing import mix_sources
from .packing import pack
from .private_spans import KINDS, find_private
from .quality import judge_quality
from .repeated_strings import remove_repeated_strings
from .sentence_spans import remove_repeated_runs
from .sequence_files import read_documents, write_sequences
from .token_alignment import align_tokenizers
from .warc import read_archives, write_archives
from .whitening import whitened_embeddings


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def curve_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with its checksum."""
    pieces = pack(table(spark, folder, "documents"), tokenizer_file(), length=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95."""
    return linked_vectors(table(spark, folder, "embeddings"), cosine=0.95)


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a weighted mix of the sources takes of each document, in training order."""
    return mix_sources(table(spark, folder, "documents"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeated strings of 400 bytes cover, and a checksum of the rest."""
    cleaned = remove_repeated_strings(table(spark, folder, "documents"), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, as these say when read back."""
    archives = new_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives, file_bytes=1 << 24)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of sentences that stood in the corpus before."""
    return remove_repeated_runs(table(spark, folder, "documents"))


def boilerplate_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that stand on ten or more sources."""
    return remove_spread_lines(table(spark, folder, "documents"), min_sites=10)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), percent=85)


def token_sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token sequences, and what the files hold of each."""
    files = new_folder(spark, "sequences")
    shards = write_sequences(table(spark, folder, "documents"), files, tokenizer_file(), end_id=2)
    return read_documents(spark, files, shards)


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then in the order of the kinds."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    placed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
    return F.array_join(F.transform(F.array_sort(placed), lambda s: s["text"]), ",")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: finds of the patterns, and all spans with the learned ones."""
    found = find_private(table(spark, folder, "documents"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    spans = F.concat("found", "added")
    return found.select("doc_id", *counts, F.sha2(_written(F.col("found")), 256).alias("base_sha256"), _written(spans).alias("spans"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in all documents, with a hash of the groups."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokenizers(table(spark, folder, "documents"), *files, shown={"groups_sha256": digest})


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their sixteen main axes, in standard deviations."""
    return whitened_embeddings(table(spark, folder, "embeddings"), components=16)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts behind it."""
    return judge_quality(table(spark, folder, "documents"))
