"""Queries that run the corpus operators with production settings over full corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import scratch
from millrace.llm import mixing, packing, url_filter, urls, warc
from millrace.llm.capture_index import CaptureIndex
from millrace.llm.embeddings import cluster_embeddings
from millrace.llm.exact_dedup import ExactDedup
from millrace.llm.jaccard import JaccardJoin
from millrace.llm.language import LanguageIdentifier, declared_language
from millrace.llm.language_model import TrigramModel
from millrace.llm.passages import PassageFinder
from millrace.llm.steps import stored
from millrace.llm.url_filter import SiteRule
from millrace.llm.wrappers import WrapperInduction
from millrace.operators.combine import union_by_name
from millrace.presets import LANDED_AT

SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

# Each source's share is proportional to the square root of its size.
MIXING_TEMPERATURE = 2.0


def archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive and index all pages, then look up each by URL and read its WARC record back."""
    pages = table(spark, corpus_dir, "pages")
    scratch_dir = scratch.new_scratch_path(spark)
    captures = warc.write_archives(pages, f"{scratch_dir}/archives", LANDED_AT)
    matched_captures = (
        CaptureIndex(spark, f"{scratch_dir}/index").build(captures).look_up(pages)
    )
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": warc.sha1_base32(F.col("payload")),
    }
    records = (
        warc.read_records(matched_captures, f"{scratch_dir}/archives")
        .withColumns(payload_columns)
        .drop("payload")
    )
    return warc.resolve_revisits(stored(records), list(payload_columns)).selectExpr(
        "page_id",
        *payload_columns,
        "record_type",
        "original_page_id AS refers_to",
        "url",
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate cluster at a cosine similarity of 0.9."""
    return cluster_embeddings(table(spark, corpus_dir, "embeddings"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one shuffled epoch of the documents, with small sources upsampled."""
    return apply_production_mix(table(spark, corpus_dir, "documents"))


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return WrapperInduction().extract(table(spark, corpus_dir, "pages"))


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return ExactDedup(
        spark, f"{corpus_dir}/documents.parquet", scratch.new_scratch_path(spark)
    ).run()


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's links and near-duplicate cluster at a Jaccard similarity of 0.75."""
    return JaccardJoin().groups(table(spark, corpus_dir, "documents"))


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the language of each document and page. Each row has either a doc_id or a page_id.

    The text model is fitted on the document labels. Page markup and URLs provide additional
    signals, and documents use their source in place of the host.
    """
    docs = table(spark, corpus_dir, "documents")
    pages = table(spark, corpus_dir, "pages")
    page_metadata = F.struct(
        "page_id", declared_language(F.col("html")).alias("declared")
    )
    articles = WrapperInduction().extract(
        pages.withColumn("about", page_metadata), id_column="about"
    )
    texts = union_by_name(
        [
            docs.selectExpr("doc_id", "text", "source AS host"),
            articles.select("about.*", "text", urls.host(F.col("url")).alias("host")),
        ]
    )
    return LanguageIdentifier(TrigramModel.fit(docs)).identify(
        texts, ["doc_id", "page_id"], host_column="host", declared_column="declared"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find passages of 50 or more words repeated from an earlier document, with or without edits."""
    return PassageFinder().find(table(spark, corpus_dir, "documents"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page URL using the site rules, falling back to rules mined from labels.

    Labels are per document, so pages are joined to them using the last number in the URL path as
    the doc_id. A page is labelled bad if that document is toxic or low quality.
    """
    pages = table(spark, corpus_dir, "pages")
    labels = table(spark, corpus_dir, "labels")
    url_doc_id = F.regexp_extract(
        urls.path(F.col("url")), r"(?<!\d)(\d++)\D*+$", 1
    ).try_cast("long")
    labelled_urls = pages.select("url", url_doc_id.alias("doc_id")).join(
        labels.selectExpr("doc_id", "toxic = 1 OR quality = 0 AS bad"), "doc_id"
    )
    return url_filter.classify_urls(
        pages, url_filter.mine_rules(labelled_urls), SITE_RULES
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of each piece."""
    return build_piece_records(table(spark, corpus_dir, "documents"))


def apply_production_mix(docs: DataFrame) -> DataFrame:
    """Mix the given documents by source using the production settings."""
    return mixing.mix_sources(
        docs, mixing.compute_sampling_rates(docs, temperature=MIXING_TEMPERATURE)
    )


def build_piece_records(docs: DataFrame) -> DataFrame:
    """Pack the given documents and return the pieces, with a checksum in place of the token ids."""
    return packing.pack(docs).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_offset",
    )


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
