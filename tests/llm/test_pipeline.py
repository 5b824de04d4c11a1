import random

import numpy as np

import corpus_pipeline
from headroom.llm.jobs import fit_quality_model
from headroom.llm.tables import read_documents
from headroom.workspace import stage
from tests.llm.support import values
from tests.llm.test_packing import count_sequences
from tests.llm.test_secret_scan import plain_spans


def decode_packed_documents(pieces, vocabulary) -> dict[int, str]:
    ids_by_doc = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids_by_doc.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4"))
    return {
        doc_id: b"".join(vocabulary.tokens[i] for i in ids[:-1]).decode()
        for doc_id, ids in ids_by_doc.items()
    }


def test_applies_every_stage(spark, tables_dir, documents, vocabulary):
    corpus_df = read_documents(spark, tables_dir).filter("n_chars > 500")
    quality_texts = values(
        corpus_df.filter(fit_quality_model(spark, tables_dir).score("text") > 0.99),
        "text",
    )
    words, rng = " ".join(quality_texts[:50]).split(), random.Random(19)
    words = [word for word in words if word.isalpha() and word.islower()]
    texts = [" ".join(rng.choices(words, k=300)).capitalize() + "." for _ in range(12)]
    footer = " ".join(words[:9]).capitalize() + "."
    rows = [(n, f"{text}\n{footer}", f"site {n}") for n, text in enumerate(texts[:11])]
    # The password and the spam text are synthetic test data.
    rows += [
        (11, f"{texts[11]} password=madeup1", None),
        (12, "BUY!! NOW### " * 99, "site 0"),
    ]
    rows += [(13, texts[0], "site 1"), rows[1], (14, None), (15, ""), (None, texts[2])]
    docs_df, row_counts = documents(rows), []
    input_dtypes = docs_df.dtypes
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, tables_dir))
        assert docs_df.dtypes == input_dtypes
        output_rows = docs_df.collect()
        assert all(
            row.n_chars == len(row.text) and row.score == "mine" for row in output_rows
        )
        row_counts.append(len(output_rows))
    assert row_counts == [15, 15, 12, 12]
    pieces = corpus_pipeline.pack(spark, docs_df, tables_dir).collect()
    expected = dict(enumerate([*texts[:11], f"{texts[11]} password=[REDACTED]"]))
    assert decode_packed_documents(pieces, vocabulary) == expected


def test_deduplicates_high_quality_text_across_sites(
    spark, tables_dir, documents, vocabulary
):
    corpus_df = read_documents(spark, tables_dir).filter("n_chars > 500")
    quality_texts = values(
        corpus_df.filter(fit_quality_model(spark, tables_dir).score("text") > 0.99),
        "text",
    )
    text = next(
        text for text in quality_texts if "\n" in text and not plain_spans(text)
    )
    docs_df = documents([(20 - n, text, f"site {n}") for n in range(12)])
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, tables_dir))
    assert decode_packed_documents(docs_df.collect(), vocabulary) == {9: text}


def test_empty_input(spark, tables_dir, documents):
    for _, transform in corpus_pipeline.STAGES:
        assert transform(spark, documents([]), tables_dir).collect() == []


def test_end_to_end_run_removes_duplicates_and_secrets(spark, tables_dir, vocabulary):
    pieces = corpus_pipeline.run(spark, tables_dir).collect()
    texts = list(decode_packed_documents(pieces, vocabulary).values())
    assert (
        len(set(texts)) == len(texts) > 0.6 * read_documents(spark, tables_dir).count()
    )
    assert not any(map(plain_spans, texts))
    assert (
        count_sequences(pieces, 2048)
        <= 1.01 * sum(piece.length for piece in pieces) / 2048 + 2
    )
