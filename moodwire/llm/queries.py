"""The operators applied to whole tables, with digests of their outputs."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.html_text import extract_main_text
from moodwire.llm.lines import drop_shared_lines
from moodwire.llm.mixing import copies_to_take, document_sizes
from moodwire.llm.near_duplicates import near_duplicate_groups
from moodwire.llm.neighbours import nearest_neighbours
from moodwire.llm.packing import pack_documents
from moodwire.llm.passages import remove_repeated_passages
from moodwire.llm.quality import quality_checks
from moodwire.llm.ranking import rank_documents
from moodwire.llm.search import exact_top_k
from moodwire.llm.toxicity import toxicity_scores
from moodwire.sources.tables import read_table

RANKED_DOCUMENTS_SQL = resources.files("moodwire.llm").joinpath("sql", "ranked_documents.sql").read_text(encoding="utf-8")


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps after lines shared by three or more are dropped."""
    out = drop_shared_lines(read_table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def exact_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best exact matches of every fiftieth vector, in 1/256 steps."""
    rows = read_table(spark, base_dir, "embeddings")
    return exact_top_k(rows, rows.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    taken = copies_to_take(document_sizes(read_table(spark, base_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group by two-word shingles."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=2)


def neighbour_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    rows = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones."""
    return toxicity_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps after passages of 400 repeated bytes are cut."""
    out = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(read_table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measures and whether it is fit for training."""
    checked = quality_checks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "good")
