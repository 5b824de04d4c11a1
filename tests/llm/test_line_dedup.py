from collections import Counter

from headroom.llm.line_dedup import remove_boilerplate, find_cross_site_lines


def test_removes_lines_by_distinct_site_count_not_occurrence_count(documents):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        ((1, "Menu\nfirst\n\nLogin\nMenu", "a"), "first\n\nLogin", 2),
        ((2, "second\n  Menu\r\n\nLogin", "b"), "second\n\nLogin", 1),
        ((3, "Menu", "c"), "", 1),
        ((4, "menu\n\nLogin\nMenu", None), "menu\n\nLogin", 1),
        ((5, "own\n" * 50, "c"), "own\n" * 50, 0),
        ((6, None, "a"), None, 0),
        ((7, "", "b"), "", 0),
        ((8, "twice\nMenu", "a"), "twice", 1),
        ((8, "twice\nMenu", "a"), "twice", 1),
        ((8, "same id", "a"), "same id", 0),
        ((None, "Menu\nno id", "a"), "no id", 1),
        ((9, f"{long_text}\nMenu", "a"), long_text, 1),
    ]
    docs = documents([row for row, _, _ in cases])
    cleaned_df = remove_boilerplate(docs, min_sites=3, count_as="gone")
    assert cleaned_df.columns == [*docs.columns, "gone"]
    actual = Counter(
        map(tuple, cleaned_df.select("doc_id", "text", "gone", "hashes").collect())
    )
    assert actual == Counter(
        (row[0], text, num_removed, "mine") for row, text, num_removed in cases
    )


def test_spare_originals_keeps_first_copy_of_mirrored_text(documents):
    cases = [
        ((n, f"own {n}\nMenu\nLogin", site), f"own {n}") for n, site in enumerate("abc")
    ]
    cases += [
        ((3, "Login\nMenu", "a"), ""),
        # Duplicates that differ only in whitespace.
        ((None, "one\ntwo", "a"), ""),
        ((11, "one\n\ntwo", "b"), "one\n\ntwo"),
        ((12, " one\r\ntwo", "c"), ""),
        # Duplicates with different surrounding boilerplate.
        ((20, "three", "a"), "three"),
        ((21, "Menu\nthree", "b"), ""),
        ((22, "three\nLogin", "c"), ""),
        # Duplicates that reach the threshold only when edited copies are counted too.
        ((30, "four\nfive", "a"), "four\nfive"),
        ((31, "four\nfive", "b"), ""),
        ((32, "four\nsix", "c"), "six"),
        ((33, "seven\nfive", "c"), "seven"),
    ]
    docs = documents([row for row, _ in cases])
    cleaned_df = remove_boilerplate(docs, min_sites=3, spare_originals=True)
    assert cleaned_df.columns == docs.columns
    actual = Counter(map(tuple, cleaned_df.select("doc_id", "text").collect()))
    assert actual == Counter((row[0], text) for row, text in cases)


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    # Line n appears twice on each of n sites. Sketches with 128 registers have about 9% error.
    sites_expr = "transform(sequence(2, 2 * id + 1), n -> id * 1000 + n div 2)"
    occurrences = spark.range(1, 301).selectExpr(
        "id AS line_hash", f"explode({sites_expr}) AS site"
    )
    rows = find_cross_site_lines(occurrences, min_sites=100, sketch_bits=7).collect()
    assert sorted(row.line_hash for row in rows) == list(range(100, 301))
    assert all(row.sites == row.line_hash for row in rows if row.is_exact)
    assert all(row.is_exact for row in rows if row.line_hash < 110)
    assert not any(row.is_exact for row in rows if row.line_hash > 250)


def test_empty_input(documents):
    assert remove_boilerplate(documents([])).collect() == []
