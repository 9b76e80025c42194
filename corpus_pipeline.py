"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages but
the last preserve the input columns. Null text is treated as empty, text is never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import scratch
from millrace.llm import queries
from millrace.llm.exact_dedup import ExactDedup
from millrace.llm.jaccard import JaccardJoin
from millrace.llm.language import LanguageIdentifier
from millrace.llm.language_model import TrigramModel
from millrace.llm.steps import WRITE_SETTINGS, stored
from millrace.session import configured

# Composite key that distinguishes rows even when doc_id is null or duplicated.
_ROW_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text, source) AS content)"
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as those without letters.

    The model is fitted on the ``lang`` labels, and ``source`` is used as the host column.
    """
    predictions = LanguageIdentifier(TrigramModel.fit(docs)).identify(
        docs.selectExpr(f"{_ROW_KEY} AS key", "text", "source"),
        ["key"],
        host_column="source",
    )
    rejected_keys = stored(predictions.filter("NOT kept").select("key"))
    return _key_rows(docs).join(rejected_keys, "key", "left_anti").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, and drop duplicate rows."""
    with scratch.temporary_folder(spark) as temp_dir:
        with configured(spark, WRITE_SETTINGS):
            docs.selectExpr(f"{_ROW_KEY} AS key", "text").write.parquet(
                f"{temp_dir}/inbox"
            )
        decisions = ExactDedup(
            spark, f"{temp_dir}/inbox", temp_dir, id_column="key"
        ).run()
        retained_keys = stored(decisions.filter("kept").select("key"))
    row_number = F.expr(
        "row_number() OVER (PARTITION BY key ORDER BY row.lang, row.n_chars)"
    )
    deduplicated = _key_rows(docs).withColumn("number", row_number).filter("number = 1")
    return deduplicated.join(retained_keys, "key", "left_semi").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Rows with a null id are retained."""
    duplicate_ids = JaccardJoin().groups(docs).filter("NOT kept").select("doc_id")
    return docs.join(stored(duplicate_ids), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch at the target weights. Upsampled documents keep their id."""
    mix_input = docs.selectExpr(
        "doc_id", "source", "text", "struct(* EXCEPT (text)) AS row"
    )
    return (
        queries.apply_production_mix(mix_input)
        .select("row.*", "text")
        .to(docs.schema.toNullable())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences and return one record per piece."""
    return queries.build_piece_records(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    with scratch.temporary_folder(spark) as staging_dir:
        for _, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, sf_dir), staging_dir)
        return stored(STAGES[-1][1](spark, docs, sf_dir))


def _key_rows(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{_ROW_KEY} AS key", "struct(*) AS row")
