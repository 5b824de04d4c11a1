"""License notice detection in pure Spark SQL, using a positional inverted index of rare words.

1. Compute the inverse document frequency (IDF) of every template word over the corpus.
2. Index only the anchors: the rarest words of each template's first key phrase. Every match must
   contain them, so looking up only these words causes no false negatives.
3. Derive a template start position from each anchor hit. A position is a candidate if all of the
   template's anchors agree on it.
4. Verify that the window around a candidate has every key phrase and enough of the other words.

The texts are scanned twice but never shuffled. The shuffle carries only one row per document and a
short window per hit.
"""

import json
import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    explode_outer,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from headroom.llm.license_templates import TEMPLATES, LicenseTemplate
from headroom.operators.keyed import aggregate

ANCHORS_PER_TEMPLATE = 2
# Maximum distance, in words, between a template word's expected and actual positions.
WINDOW_PADDING_WORDS = 3
# Limit on the total word count across templates, because the index is broadcast.
MAX_TEMPLATE_WORDS = 200_000

# After ASCII lowercasing, a word is a run of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEX_SCHEMA = """array<struct<
    template: string, label: string, min_score: double,
    wording: array<struct<word: string, idf: double>>,
    phrases: array<struct<offset: int, words: array<string>>>,
    anchors: array<struct<word: string, offset: int>>>>"""


def tokenize_words(text: Column | str) -> Column:
    """Split text into ASCII-lowercased words. Null text yields an empty array."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ``notices``, sorted by position.

    Each notice has ``word`` (the zero-based position of its first key phrase), ``template``,
    ``label`` and ``score`` (the IDF-weighted fraction of template words matched, from 0 to 1). Null
    or empty text has no words and no notices. Rows with the same ``doc_id`` (including null) and
    ``text`` are treated as one document. Other columns are ignored.
    """
    digest = xxhash64("text").alias("digest")
    words = tokenize_words("text").alias("words")
    tokenized_df = docs.select("doc_id", digest, words)
    entries = _build_index_entries(tokenized_df, templates)
    index_df = _literal_table(docs.sparkSession, entries, _INDEX_SCHEMA)
    hits_df = _find_anchor_hits(tokenized_df, entries)
    notices_df = _verify_candidates(_find_candidates(hits_df, index_df), index_df)
    notices_agg = "sort_array(collect_list(notice)) AS notices"
    return aggregate(notices_df, ["file"], notices_agg).select(
        "file.doc_id", "file.n_words", "notices"
    )


def _parse_template(template: LicenseTemplate) -> tuple[list[str], list[range]]:
    """Return a template's words and the index range of each key phrase."""
    words, phrases = [], []
    for i, part in enumerate(re.split("[{}]", template.text.encode().lower().decode())):
        part_words = re.findall(WORD_PATTERN, part)
        if i % 2 and part_words:
            phrases.append(range(len(words), len(words) + len(part_words)))
        words += part_words
    if not phrases:
        raise ValueError(f"The template {template.name} has no key phrase")
    return words, phrases


def _build_index_entries(
    tokenized_df: DataFrame, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    parsed = [_parse_template(template) for template in templates]
    if not 0 < sum(len(words) for words, _ in parsed) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    if len({template.name for template in templates}) < len(templates):
        raise ValueError("Each template needs a name of its own")
    idf = _compute_idf(
        tokenized_df, sorted({word for words, _ in parsed for word in words})
    )
    entries = []
    for template, (words, phrases) in zip(templates, parsed):
        anchor_offsets = sorted(phrases[0], key=lambda pos: -idf[words[pos]])[
            :ANCHORS_PER_TEMPLATE
        ]
        entries.append(
            {
                "template": template.name,
                "label": template.label,
                "min_score": template.min_score,
                "wording": [{"word": word, "idf": idf[word]} for word in words],
                "phrases": [
                    {"offset": p.start, "words": words[p.start : p.stop]}
                    for p in phrases
                ],
                "anchors": [
                    {"word": words[pos], "offset": pos} for pos in anchor_offsets
                ],
            }
        )
    return entries


def _compute_idf(tokenized_df: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the smoothed IDF (at least 1) of each vocabulary word over all documents."""
    # Append an empty-string sentinel to every document so the same pass also counts documents.
    terms = array_append(array_intersect("words", _word_array(vocabulary)), "")
    doc_freqs = dict(
        tokenized_df.select(explode_outer(terms)).groupBy("col").count().collect()
    )
    num_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _word_array(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed a small table in the query plan as a literal, so reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )


def _find_anchor_hits(tokenized_df: DataFrame, entries: list[dict]) -> DataFrame:
    """Return one row per occurrence of an anchor ``word`` in each ``file``.

    ``at`` is the anchor's position, and ``around`` holds the context words starting at position
    ``origin``. A file without anchors yields a single row with null hit columns.
    """
    anchors = sorted(
        {anchor["word"] for entry in entries for anchor in entry["anchors"]}
    )
    radius = WINDOW_PADDING_WORDS + max(len(entry["wording"]) for entry in entries)
    positions = array_compact(
        transform("words", lambda word, pos: when(word.isin(anchors), pos))
    )
    origin_expr = f"greatest(at - {radius}, 0)"
    hit_expr = f"""struct(words[at] AS word, at, {origin_expr} AS origin,
        slice(words, {origin_expr} + 1, {2 * radius + 1}) AS around)"""
    return (
        tokenized_df.withColumn(
            "places", when(arrays_overlap("words", _word_array(anchors)), positions)
        )
        .selectExpr(
            "struct(doc_id, digest, CAST(size(words) AS bigint) AS n_words) AS file",
            f"transform(places, at -> {hit_expr}) AS hits",
        )
        .selectExpr("file", "inline_outer(hits)")
    )


def _find_candidates(hits_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Count the matching anchors (``agreeing``) per ``file``, ``template`` and ``start``.

    ``window`` covers the template plus ``WINDOW_PADDING_WORDS`` words on each side. It is
    left-padded with empty strings if it starts before the beginning of the file.
    """
    span_expr = f"size(wording) + {2 * WINDOW_PADDING_WORDS} AS span"
    postings_df = index_df.selectExpr("template", span_expr, "inline(anchors)")
    window_start_expr = f"(start - {WINDOW_PADDING_WORDS} - origin)"
    window_expr = f"""concat(array_repeat('', -{window_start_expr}),
        slice(around, greatest({window_start_expr}, 0) + 1, span + least({window_start_expr}, 0)))"""
    starts_df = hits_df.join(broadcast(postings_df), "word", "left").selectExpr(
        "file", "template", "offset", "at - offset AS start", f"{window_expr} AS window"
    )
    agg_exprs = "size(collect_set(offset)) AS agreeing", "first(window) AS window"
    return aggregate(starts_df, ["file", "template", "start"], *agg_exprs)


def _verify_candidates(candidates_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return each candidate's ``file`` and ``notice``, which is null if verification fails."""
    # The first key phrase determines the start position, so only later phrases may be shifted.
    has_phrases_expr = f"""forall(transform(phrases, (phrase, k) -> exists(
        IF(k = 0, array(0), sequence(-{WINDOW_PADDING_WORDS}, {WINDOW_PADDING_WORDS})),
        shift -> slice(window, phrase.offset + shift + {WINDOW_PADDING_WORDS + 1}, size(phrase.words))
            = phrase.words)), found -> found)"""
    matched_idf_expr = f"""transform(wording, (entry, k) ->
        IF(array_contains(slice(window, k + 1, {2 * WINDOW_PADDING_WORDS + 1}), entry.word), entry.idf, 0D))"""
    score_expr = " / ".join(
        f"reduce({terms}, 0D, (a, b) -> a + b)"
        for terms in (matched_idf_expr, "wording.idf")
    )
    notice_expr = "struct(CAST(start + phrases[0].offset AS bigint) AS word, template, label, score)"
    return (
        candidates_df.join(broadcast(index_df), "template", "left")
        .selectExpr(
            "*",
            f"IF(agreeing = size(anchors) AND {has_phrases_expr}, {score_expr}, NULL) AS score",
        )
        .selectExpr("file", f"IF(score >= min_score, {notice_expr}, NULL) AS notice")
    )
