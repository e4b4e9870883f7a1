"""End-to-end pipeline tests on a small corpus with injected edge cases. The password is fake."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.support import add_conflicting_columns, replace_random_words, create_df
from tests.support import stopping_at
from tillhouse.llm.queries import read_corpus_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {"en": "th er ing ou ly", "fr": "é eau oi que ç"}


def write_corpus(spark, corpus_dir: str, rows: list[tuple], benchmark_texts: list[str]):
    docs = add_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "language row contamination secrets start",
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = create_df(
        spark, enumerate(benchmark_texts), "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs


def test_each_stage_drops_only_expected_documents(spark, tmp_path, out):
    rng = random.Random(22)

    def make_text(lang: str, num_words: int = 150) -> str:
        return " ".join(
            "".join(rng.choices(SYLLABLES[lang].split(), k=4)) for _ in range(num_words)
        )

    rows = [
        (doc_id, make_text(lang), lang, "web", 0)
        for doc_id, lang in enumerate(["en", "fr"] * 20)
    ]
    benchmark_text = make_text("en", 30)
    text_with_secret = make_text("fr") + " password=made-up-value"
    injected_texts = [
        None,
        "",
        "1 2 3",
        rows[0][1],
        replace_random_words(rng, rows[1][1], 1),
        f"{make_text('en')} {benchmark_text}",
    ]
    injected_texts += [text_with_secret, f"{make_text('en', 20_000)} {benchmark_text}"]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(injected_texts, 50)
    ] + rows[2:3]
    docs = write_corpus(spark, str(tmp_path), rows, [benchmark_text])

    pieces = corpus_pipeline.run(spark, str(tmp_path), out).collect()
    stage_dfs = [
        read_corpus_table(spark, out, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert [sorted(row.doc_id for row in df.collect()) for df in stage_dfs] == [
        sorted([*range(40), 2, 53, 54, 55, 56, 57]),
        [*range(40), 55, 56, 57],
        [*range(40), 56, 57],
        [*range(40), 56, 57],
    ]
    redacted = text_with_secret.replace("made-up-value", "[SECRET]")
    assert stage_dfs[-1].filter("doc_id = 56").first()[1:5] == (
        redacted,
        "fr",
        None,
        len(redacted),
    )
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == [
        *range(40),
        56,
        57,
    ]


def test_resume_skips_completed_stages(spark, tmp_path, out, monkeypatch):
    source_dir, started_stages = str(tmp_path), []
    write_corpus(spark, source_dir, [(1, "a text", "en", "web", 6)], [])

    def make_spy_stage(name: str):
        return name, lambda spark, docs, sf_dir: started_stages.append(name) or docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_spy_stage(name) for name in "abc"]
    )
    corpus_pipeline.run(spark, source_dir, out)
    with stopping_at("replace", "b"):
        corpus_pipeline.run(spark, source_dir, out)
    started_stages.clear()
    assert corpus_pipeline.run(spark, source_dir, out, resume=True).count() == 1
    assert started_stages == ["b", "c"]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
