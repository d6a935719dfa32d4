"""The corpus pipeline stage by stage, and what all named queries have in common."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadledger.llm import queries
from roadledger.scratch import write_scratch_table
from roadledger.sources.tables import read_table, write_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, rows

SCHEMAS = {
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.secret_spans: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint",
}
# A credential made up for the test.
TOKEN = "9c1e07b35fd24a68b0e3c7715a"


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in ("documents", "labels", "benchmark", "pages"):
        write_table(read_table(spark, sample_dir, name).limit(0), folder, name)
    return folder


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_give_no_rows_and_the_usual_columns(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    assert result.schema.simpleString().startswith(f"struct<{SCHEMAS[query]}")
    assert result.collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.secret_spans],
    ids=lambda query: query.__name__,
)
def test_native_queries_run_no_python(spark, sample_dir, monkeypatch, query):
    def refuse(*_):
        raise AssertionError("Python code was sent to the executors")

    monkeypatch.setattr("pyspark.serializers.CloudPickleSerializer.dumps", refuse)
    assert query(spark, sample_dir).collect()


def test_every_stage_acts_on_its_own_cases_and_keeps_all_columns(
    spark, sample_dir, task_size
):
    sample = read_table(spark, sample_dir, "documents")
    good = read_table(spark, sample_dir, "labels").filter("quality = 1 AND toxic = 0")
    sources = (
        sample.join(good, "doc_id")
        .filter("n_chars > 3000")
        .dropDuplicates(["n_chars"])
        .orderBy("n_chars")
    )
    clean, copied, quoting, leaking, insulting = (
        " ".join(doc.text.split()[::-1]) for doc in sources.take(5)
    )
    item = read_table(spark, sample_dir, "benchmark").first().text
    planted = [
        clean,
        copied,
        copied,
        edited(copied, 1, 2),
        f"{quoting} {item}",
        f'{leaking} token = "{TOKEN}"',
    ]
    # Shouting and insults, added to clean texts for the test.
    planted += [
        clean.upper().replace(" ", "!! "),
        insulting + " idiot moron scum loser stupid trash" * 4,
        *EDGE_CASE_TEXTS,
    ]
    planted = documents(
        spark, [*planted, clean], [*range(-100, -100 + len(planted)), -100]
    )
    clashing = {
        name: F.lit(name) for name in ("kept", "key", "doc", "row", "ids", "a.b")
    }
    docs = sample.unionByName(planted, allowMissingColumns=True).withColumns(clashing)

    survivors = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result, _ = write_scratch_table(stage(spark, docs, sample_dir))
        assert result.dtypes == docs.dtypes
        survivors.append(
            [
                doc_id + 100
                for (doc_id,) in rows(result.filter("doc_id < 0").select("doc_id"))
            ]
        )
        docs = result
    assert survivors == [[0, 0, 1, 2, 3, 4, 5], [0, 1, 4, 5], [0, 1, 5], [0, 1, 5]]
    assert docs.filter("doc_id = -95").first().text.endswith('token = "<SECRET>"')
    assert {row[-len(clashing) :] for row in docs.collect()} == {tuple(clashing)}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert rows(pieces.filter("start = 0").select("doc_id")) == rows(
        docs.select("doc_id")
    )
