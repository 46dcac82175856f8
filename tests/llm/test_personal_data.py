"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

from barlake.llm import personal_data, queries
from barlake.llm.personal_data import discover, find_personal_data, mask_personal_data
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    read_table_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value):
    luhn_terms = [
        sum(divmod(x * (1 + i % 2), 10))
        for i, x in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_fixed_format_pii_matches_reference_regexes(spark):
    rng = random.Random(5)
    parts = [
        *"a@@..-_+ 019(😀é",
        "b@c.d",
        "10.0",
        "255",
        "256",
        "4111 1111",
        "+1 555",
        "0000",
    ]
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(parts, k=40))) for i in range(600)
    ]
    rows += [
        (-1, "a@b.c_d@e.f 4111 1111 1111 1111"),
        (-2, "7" * 3000 + " a@b" + ".c" * 9000),
    ]
    rows += [(-4, "😀 10.0.0.1, " * 5000)]
    docs = documents(spark, rows)
    result_df = find_personal_data(docs)
    fixed_format_spans = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "identifier"])
        for row in result_df.collect()
    ]
    assert sort_rows(fixed_format_spans) == sort_rows(
        (doc_id, reference_pii_spans(text)) for doc_id, text in rows
    )
    assert_columns_preserved(result_df, docs, ["spans"])
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().simpleString()
    )


def make_bootstrap_corpus():
    """Build a corpus that requires two rounds of pattern bootstrapping.

    Seed matches yield the pattern "handle", whose new matches yield "ping". Neither "the" nor
    "order" should become a pattern.
    """
    lines = [f"my handle: user{i}@mail.example" for i in range(20)]
    lines += [f"my handle: @fox_{i:03}" for i in range(6)]
    lines += [f"just ping @fox_{i:03}" for i in range(6)] + ["just ping @owl_999"]
    lines += [
        f"the 10.0.0.{i} and the end of the day in the sun by the sea" for i in range(9)
    ]
    lines += ["the 20240101 release"] + [f"order 10.1.1.{i}" for i in range(3)]
    lines += [f"order A-{1000 + i}" for i in range(20)] + ["so @owl_999 wrote"]
    return [
        (i, f"{make_text(i, 9)} {line} {make_text(-i - 0.5, 9)}")
        for i, line in enumerate(lines)
    ]


def test_bootstrapping_finds_identifiers_two_hops_from_seeds(spark):
    docs = documents(spark, make_bootstrap_corpus())
    identifiers = {
        row.text[span.start : span.end]
        for row in find_personal_data(docs).collect()
        for span in row.spans
        if span.kind == "identifier"
    }
    assert identifiers == {f"@fox_{i:03}" for i in range(6)} | {"@owl_999"}
    confidence = {
        row.words: row.confidence for row in discover(docs).patterns.collect()
    }
    assert confidence["handle"] > confidence["ping"] and not {"the", "order"} & set(
        confidence
    )


def test_masking_replaces_only_pii_spans(spark):
    cases = {
        "\ufeff😀 a@b.example, 1.2.3.4\ufeff": "\ufeff😀 [EMAIL], [IP]\ufeff",
        "x@10.0.0.1 +4222222222222.": "[EMAIL] [PHONE].",
        "4111-1111-1111-1111 or 1.2.3.999": "[CARD] or 1.2.3.999",
        "(@owl_999)": "([IDENTIFIER])",
    }
    rows = make_edge_case_rows() + [(9100, text) for text in cases]
    docs = documents(spark, make_bootstrap_corpus() + rows)
    masked_df = mask_personal_data(docs)
    actual_df = masked_df.where(
        "doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 999"
    ).select("doc_id", "text")
    assert sort_rows(actual_df.collect()) == sort_rows(
        (i, cases.get(x, x)) for i, x in rows
    )
    assert_columns_preserved(masked_df, docs)


def test_masks_short_and_alphabetic_tokens_in_high_confidence_slots(spark):
    names = ["@bob", "jo_92", "john.smith", "bob", "Zoë", "7", "@fox_001"]
    cases = {f"😀 My handle: {name}.": "😀 My handle: [IDENTIFIER]." for name in names}
    cases |= {
        "my handle @al, my handle: a@b.example": "my handle [IDENTIFIER], my handle: [EMAIL]",
        "then jo.ann (signed off)": "then [IDENTIFIER] (signed off)",
    }
    cases |= {
        text: text
        for text in ["bob is 7", "my handle broke", "panhandle: dry", "ping-pong"]
    }
    seed_rows = [
        (100 + i, f"{make_text(i, 3)} u{i}@mail.example (signed off)") for i in range(5)
    ]
    docs = documents(
        spark, make_bootstrap_corpus() + seed_rows + list(enumerate(cases, 1000))
    )
    masked_df = (
        mask_personal_data(docs).where("doc_id >= 1000").select("doc_id", "text")
    )
    assert dict(masked_df.collect()) == dict(enumerate(cases.values(), 1000))


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_pii_spans_query_matches_reference_regexes(spark, data_dir):
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    results = queries.personal_data_spans(spark, data_dir).collect()
    assert len(results) == len(texts) and any(
        "identifier" in row.spans for row in results
    )
    for row in results:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(x) for x in REFERENCE_PII_FORMATS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            x for x in row.spans.split(",") if x and "identifier" not in x
        ] == serialized_spans


def test_phrase_count_applies_semi_join_before_aggregation(spark, capsys):
    phrases_df = spark.range(3).toDF("phrase")
    personal_data._count_phrases(
        documents(spark, make_bootstrap_corpus()), phrases_df
    ).explain()
    assert "LeftSemi" in capsys.readouterr().out.split("partial_count")[-1]


def track_slot_search_counts(monkeypatch):
    """Spy on ``_slot_searches`` and return a list recording each call's (text, pattern) pair count."""
    counts = []
    original_slot_searches = personal_data._slot_searches

    def count_searches(*args):
        pairs_df = original_slot_searches(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(personal_data, "_slot_searches", count_searches)
    return counts


def make_shared_suffix_corpus():
    """Build 12 texts that yield four patterns ending in "the", and 200 that share only that word."""
    verbs = "ask", "call", "mail", "tell"
    lines = [f"{verb} the {verb}{i}@x.example" for verb in verbs for i in range(3)]
    return list(enumerate(lines + [f"the end of the day {i}" for i in range(200)]))


def test_searches_only_texts_containing_full_pattern(spark, monkeypatch):
    counts = track_slot_search_counts(monkeypatch)
    docs = documents(spark, [*make_shared_suffix_corpus(), (-1, "CALL, the bob")])
    assert (
        mask_personal_data(docs).where("doc_id = -1").first().text
        == "CALL, the [IDENTIFIER]"
    )
    assert counts == [13]


def test_initial_phrase_count_does_not_affect_discovered_patterns(spark, monkeypatch):
    docs = documents(spark, make_bootstrap_corpus())
    results = []
    for fraction in (0.0, 1.0):
        monkeypatch.setattr(personal_data, "_FIRST_COUNT_SHARE", fraction)
        results.append(sorted(discover(docs).patterns.collect()))
    assert results[0] and results[0] == results[1]


def test_slot_search_scans_text_once_per_pattern(spark, capsys):
    searches_df = spark.createDataFrame([], "text string, side string, words string")
    searches_df.select(personal_data._find_slot_matches().alias("slots")).explain()
    assert re.findall(r"regexp_\w+", capsys.readouterr().out) == ["regexp_replace"]


def reference_slots(text, side, phrase):
    phrase_regex = r"[\W\d_]+".join(phrase.split())
    for token in re.finditer(r"[\w@](?:[./+-]?[\w@]|(?<=[0-9]) [0-9])*", text):
        if side == "before":
            separator = re.search(
                rf"(?i)(?<![^\W\d_]){phrase_regex}([^\w@]+)\Z", text[: token.start()]
            )
        else:
            separator = re.match(
                rf"(?i)([^\w@]+){phrase_regex}(?![^\W\d_])", text[token.end() :]
            )
        if separator:
            yield *token.span(), token[0], separator[1].replace("\v", "\n")


def test_slots_on_both_sides_match_reference_regexes(spark):
    rng = random.Random(7)
    parts = [*"   .-:(😀é_@17\v", "to ", " TO", "to", " me ", "me", "1 2", "$1"]
    texts = ["", *("".join(rng.choices(parts, k=60)) for _ in range(300))]
    phrases = "to", "to me", "to to"
    rows = [
        (x, side, phrase)
        for x in texts
        for side in ("before", "after")
        for phrase in phrases
    ]
    searches_df = spark.createDataFrame(rows, "text string, side string, words string")
    results = searches_df.withColumn(
        "slots", personal_data._find_slot_matches()
    ).collect()
    assert len({row[1:3] for row in results if row.slots}) == 6
    for *search_args, slots in results:
        assert sorted(map(tuple, slots)) == list(reference_slots(*search_args))
