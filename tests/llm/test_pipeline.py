import corpus_pipeline
from millrace.llm.steps import stored
from tests.llm.corpora import sample, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    english = [
        doc["text"] for doc in sample(sample_dir, "documents") if doc["lang"] == "en"
    ]
    vocabulary = sorted(
        {word for text in english[:60] for word in text.split() if word.isalpha()}
    )
    clean = [" ".join(vocabulary[start::40]) for start in range(40)]
    texts = {
        **dict(enumerate(clean[:-1])),
        None: clean[-1],
        50: None,
        51: "",
        52: "1234 !!!",
    }
    texts |= {60: clean[0].replace(" ", "  "), 61: clean[1], 70: f"{clean[2]} the end"}
    rows = [
        (n, text, "en" if n else None, "web" if n else None, None)
        for n, text in texts.items()
    ]
    docs = table(spark, [*rows, rows[5]], SCHEMA)

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stored(stage(spark, docs, sample_dir))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs = result.filter("start = 0") if name == "packing" else result
        ids_by_stage[name] = sorted((row.doc_id for row in docs.collect()), key=str)

    def ids_excluding(*dropped_ids: int) -> list:
        return sorted(texts.keys() - set(dropped_ids), key=str)

    assert ids_by_stage["language_id"] == sorted(
        [5, *ids_excluding(50, 51, 52)], key=str
    )
    assert ids_by_stage["exact_dedup"] == ids_excluding(50, 51, 52, 0, 61)
    assert ids_by_stage["jaccard_join"] == ids_excluding(50, 51, 52, 0, 61, 70)
    assert ids_by_stage["mixing"] and set(ids_by_stage["mixing"]) <= set(
        ids_by_stage["jaccard_join"]
    )
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids_crc32" in packed_df.columns and packed_df.isEmpty()
