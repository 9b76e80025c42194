"""Mix sources to target weights with Poisson sampling, using only SQL expressions."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.llm.steps import stored
from millrace.operators.combine import aggregate
from millrace.session import create_literal_df


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``size``, ``target_share`` of the mix and sampling ``rate`` of each ``source``.

    Sizes are bytes of text plus one per document, so null and empty texts still count. The mix is
    ``epochs`` times the size of the corpus. ``weights`` are normalized to sum to 1 over the sources
    present, and unlisted sources get 0. By default, a source's weight is its size to the power
    ``1 / temperature``, so higher temperatures favour small sources. Null counts as its own source.
    """
    if not all(
        0 <= weight < math.inf for weight in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    doc_sizes = docs.selectExpr(
        f"CAST({quoted(source_column)} AS STRING) AS source",
        f"coalesce(octet_length({quoted(text_column)}), 0) + 1L AS size",
    )
    source_sizes = aggregate(doc_sizes, ["source"], {"size": "sum(size)"})
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_literal_df(
            docs.sparkSession, weights.items(), "named string, weight double"
        )
        weighted = source_sizes.join(
            weights_df, F.expr("source <=> named"), "left"
        ).fillna({"weight": 0})
    weighted = stored(weighted)
    total_size, total_weight = weighted.selectExpr("sum(size)", "sum(weight)").first()
    share = F.col("weight") / (total_weight or 1)
    rate = share * (float(epochs) * (total_size or 0)) / F.col("size")
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Replicate each document by a Poisson draw at its source's rate, and shuffle the result.

    Rows keep their columns and gain ``copy`` (zero-based), ``copies`` and the sort key
    ``shuffle_key``; input columns with those names are replaced. Draws are hashes of the seed, id
    and text, so the mix is deterministic regardless of partitioning or task retries. Null ids and
    texts are hashed like any other value, duplicate rows each get the same number of copies, and
    sources without a rate are dropped. Empty input returns no rows.
    """
    hash_expr = f"xxhash64({seed}L, {quoted(id_column)}, {quoted(text_column)})"
    hashed_docs = docs.selectExpr(
        "struct(*) AS document",
        f"CAST({quoted(source_column)} AS STRING) AS origin",
        f"{hash_expr} AS identity",
    )
    uniform_expr = f"shiftrightunsigned(identity, 11) / {2**53}D"
    with_copies = hashed_docs.join(
        stored(_build_poisson_cdfs(rates)), F.expr("origin <=> source")
    ).selectExpr(
        "document",
        "identity",
        f"fewest + size(filter(cumulative, chance -> chance <= {uniform_expr})) AS copies",
    )
    replicated = with_copies.selectExpr(
        "*", "explode(if(copies > 0, sequence(0, copies - 1), array())) AS copy"
    )
    added_columns = ("copy", "copies", "shuffle_key")
    passthrough_columns = [
        f"document.{quoted(name)}"
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return replicated.selectExpr(
        *passthrough_columns,
        "copy",
        "copies",
        "xxhash64(identity, copy) AS shuffle_key",
    ).orderBy("shuffle_key")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF, starting at ``fewest`` copies, to double precision.

    Probability masses use the recurrence p(k) = p(k - 1) * rate / k in log space and are normalized
    to sum to 1, which avoids underflow at any rate.
    """
    counts = rates.filter("rate > 0").selectExpr(
        "source",
        "rate",
        """explode(sequence(greatest(floor(rate - 9 * sqrt(rate)), 0),
                            ceil(rate + 9 * sqrt(rate)) + 12)) AS k""",
    )
    running_window = "OVER (PARTITION BY source ORDER BY k)"
    masses = counts.selectExpr(
        "source", "k", f"exp(sum(if(k = 0, 0, ln(rate / k))) {running_window}) AS mass"
    )
    cdf = masses.selectExpr(
        "source",
        "k",
        f"sum(mass) {running_window} / sum(mass) OVER (PARTITION BY source) AS chance",
    )
    return aggregate(
        cdf,
        ["source"],
        {"fewest": "min(k)", "cumulative": "sort_array(collect_list(chance))"},
    )
