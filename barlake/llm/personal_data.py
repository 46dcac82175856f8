"""PII detection and masking using fixed formats and bootstrapped context patterns.

Addresses and numbers in known formats are the *seeds*. The words around a seed or any other
candidate identifier are *patterns*; the identifiers are *instances*. Confidence is propagated
iteratively over the bipartite graph: patterns are scored from their instances, and instances from
their trusted patterns. Once the set of trusted patterns converges, their instances are reported
wherever they occur (based on Agichtein and Gravano, "Snowball", 2000). Other tokens, regardless of
length, are reported where they fill the *slot* adjacent to a trusted pattern.

Uses only built-in Spark expressions, joins and aggregations; no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.frames import (
    join_lookup,
    text_digest,
    unique_column_name,
    text_or_empty,
)
from barlake.llm.spans import find_matches, let, replace_spans, running_lengths
from barlake.operators.joins import broadcast_if_small
from barlake.sources.scratch import Scratch

DISCOVERED_KIND = "identifier"
# Access keys. Used only as a seed, because the format also matches ordinary checksums.
HEX_KEY_PATTERN = "[0-9a-fA-F]{32,}"

# A token containing a digit, "@" or "_"; digit groups may be separated by single spaces.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9_@./+-])[A-Za-z./+-]*+[0-9_@]"
    r"(?:[./+-]?[A-Za-z0-9_@]|(?<=[0-9]) [0-9])*+"
)
# Every candidate or format match contains one of these. Listing the digits is faster than a range.
_PREFILTER_PATTERN = "[0123456789_@]"
_WORD_SEPARATOR_PATTERN = r"\P{L}++"

# Fraction of texts sampled for the initial phrase count, which prunes the most common phrases.
_FIRST_COUNT_SHARE = 0.1
# Log2 of the maximum number of 64-bit blocks in the phrase bitmap filter.
_BITMAP_BLOCK_BITS = 19

# A complete token in any script, and the gap between two tokens.
_TOKEN_CHARS = r"\p{L}\p{M}\p{N}_@"
_TOKEN_PATTERN = (
    rf"(?<![{_TOKEN_CHARS}])(?<![{_TOKEN_CHARS}][./+-])(?!(?<=[0-9] )[0-9])"
    rf"[{_TOKEN_CHARS}](?:[./+-]?[{_TOKEN_CHARS}]|(?<=[0-9]) [0-9])*+"
)
_GAP_PATTERN = rf"[^{_TOKEN_CHARS}]++"
# Delimits a match's capture groups. It is whitespace, so a newline can replace it in the input.
_MARKER = "\v"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.length(_extract_digits(value)).between(12, 19) & passes_luhn


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class _Format(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    needs: str = ""  # Required substring; texts without it are skipped


# Possessive quantifiers and lookbehinds do not change the matches here. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
FORMATS = {
    "email": _Format(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        needs="@",
    ),
    "ip": _Format(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": _Format(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": _Format(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, needs="+"),
}


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that determine when a context pattern is trusted.

    A pattern needs ``min_support`` distinct known instances and a mean instance confidence of
    ``min_confidence``, smoothed with one extra unknown instance. At least ``min_slot_share`` of its
    occurrences in the corpus must also be adjacent to an identifier, which excludes words such as
    "the". Candidates matching one of ``seed_patterns`` are also seeds, but are reported only if
    they are instances of a trusted pattern.

    Candidates match ``candidate_pattern`` (by default, a token with a digit, "@" or "_") and are at
    least ``min_candidate_chars`` long. They contribute to pattern confidence and, once discovered,
    are reported wherever they occur. Other tokens, such as "42" or "bob", may be harmless
    elsewhere, so they are reported only in the slot of a trusted pattern. A plain word in a slot
    must be separated from the pattern by the same punctuation, if any, as one of its instances:
    "handle: bob", but not "handle broke".
    """

    seed_patterns: tuple[str, ...] = (HEX_KEY_PATTERN,)
    min_support: int = 3
    min_confidence: float = 0.5
    min_slot_share: float = 0.25
    candidate_pattern: str = _CANDIDATE_PATTERN
    min_candidate_chars: int = 6


class Discovery(NamedTuple):
    """Trusted patterns and identifier spans bootstrapped from a corpus."""

    patterns: DataFrame  # side, words, confidence
    spans: DataFrame  # Discovered identifier spans, keyed by text digest


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each match, in code points.

    Each of ``FORMATS`` is matched independently, leftmost first and without overlaps, and invalid
    matches are dropped. Discovered spans have the kind ``identifier`` and never overlap another
    span. Spans are sorted by start, with ties broken by ``FORMATS`` order. Null and empty texts
    have no spans. Identical texts get identical spans regardless of id, other columns pass through,
    and empty input produces empty output.
    """
    spans_col = unique_column_name(docs, "spans")
    return (
        _with_pii_spans(docs, settings, spans_col)
        .withColumn("spans", F.col(spans_col))
        .drop(spans_col)
    )


def mask_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace the spans from :func:`find_personal_data` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All rows are returned; texts without spans,
    including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    masked = replace_spans(
        F.col("text"),
        F.col(spans_col),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    return (
        _with_pii_spans(docs, settings, spans_col)
        .withColumn("text", masked)
        .drop(spans_col)
    )


def discover(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> Discovery:
    """Bootstrap over all of ``docs`` until the set of trusted patterns converges."""
    output_scratch = Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.materialize(_extract_mentions(docs, settings))
        edges, occurrences = _build_pattern_graph(docs, mentions, settings, scratch)
        patterns = output_scratch.materialize(
            _find_trusted_patterns(edges, settings, scratch)
        )
        instances = (
            edges.join(patterns, ["side", "words"]).select("instance").distinct()
        )
        discovered = mentions.filter("is_candidate").join(
            scratch.materialize(instances), "instance"
        )
        slots = _extract_slot_tokens(docs, patterns, occurrences, mentions, scratch)
        discovered = _add_non_overlapping_slots(
            discovered, slots, mentions.filter(~F.col("is_candidate"))
        )
        spans = F.collect_list(
            _make_span(F.col("start"), F.col("end"), DISCOVERED_KIND)
        ).alias("spans")
        return Discovery(
            patterns,
            output_scratch.materialize(discovered.groupBy("digest").agg(spans)),
        )


def _with_pii_spans(
    docs: DataFrame, settings: BootstrapSettings, spans_col: str
) -> DataFrame:
    discovered = broadcast_if_small(discover(docs, settings).spans)
    format_spans = _find_format_matches(
        lambda match, kind: _make_span(match["start"], match["end"], kind)
    )
    format_spans = F.when(
        F.col("text").rlike(_PREFILTER_PATTERN), format_spans
    ).otherwise(F.array())
    sorted_spans = F.sort_array(
        F.concat(format_spans, F.coalesce(F.col(spans_col), F.array()))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            [span[key].alias(key) for key in ("kind", "start", "end")]
        ),
    )
    return join_lookup(docs, text_digest(), discovered, spans_col).withColumn(
        spans_col, spans
    )


def _make_span(start: Column, end: Column, kind: str) -> Column:
    """Build a span struct that sorts by start, then by kind priority."""
    order = F.lit([*FORMATS, DISCOVERED_KIND].index(kind)).alias("order")
    return F.struct(
        start.alias("start"), order, end.alias("end"), F.lit(kind).alias("kind")
    )


def _find_format_matches(map_match: Callable[[Column, str], Column]) -> Column:
    """Return ``map_match(match, kind)`` for each valid match of every format."""

    def match_format(
        kind: str, pattern: str, is_valid: Callable, required_substring: str
    ) -> Column:
        text = F.when(
            F.col("text").contains(required_substring), F.col("text")
        ).otherwise("")
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match["value"])
        )
        return F.transform(valid_matches, lambda match: map_match(match, kind))

    return F.concat(*(match_format(kind, *spec) for kind, spec in FORMATS.items()))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_SEPARATOR_PATTERN), "")


def _extract_mentions(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return each distinct text's format matches and the candidates that do not overlap them."""
    candidates = F.filter(
        find_matches(text_or_empty(), settings.candidate_pattern),
        lambda match: match["end"] - match["start"] >= settings.min_candidate_chars,
    )
    matches = F.concat(
        _find_format_matches(
            lambda match, _: match.withField("is_candidate", F.lit(False))
        ),
        F.transform(
            candidates, lambda match: match.withField("is_candidate", F.lit(True))
        ),
    )
    if settings.candidate_pattern == _CANDIDATE_PATTERN:
        docs = docs.filter(F.col("text").rlike(_PREFILTER_PATTERN))
    mentions = docs.select(text_digest().alias("digest"), "text").select(
        "digest", F.inline(matches)
    )
    deduplicated = mentions.groupBy(mentions.columns).agg(F.count("*").alias("copies"))

    is_covered = F.col("is_candidate") & _overlaps_another("is_candidate")
    is_seed = ~F.col("is_candidate")
    for pattern in settings.seed_patterns:
        is_seed |= F.col("value").rlike(f"^(?:{pattern})$")
    valid_mentions = deduplicated.withColumn("is_covered", is_covered).filter(
        ~F.col("is_covered")
    )
    return valid_mentions.select(
        "digest",
        "start",
        "end",
        "is_candidate",
        "copies",
        is_seed.alias("is_seed"),
        F.unhex(F.md5(F.lower("value"))).alias("instance"),
        _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
    )


def _overlaps_another(tiebreaker_col: str) -> Column:
    window = Window.partitionBy("digest").orderBy("start", "end", tiebreaker_col)
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (max_prev_end > F.col("start")) | (
        F.lead("start").over(window) < F.col("end")
    )
    return overlaps.eqNullSafe(True)


def _context_patterns(before: Column, after: Column) -> Column:
    """Return the unigram and bigram before a mention and the bigram after it, where present."""

    def build_pattern(side: str, words: Column, start: int, n_words: int) -> Column:
        phrase = F.array_join(F.slice(words, start, n_words), " ").alias("words")
        fields = F.lit(side).alias("side"), phrase, _extract_punctuation(gaps[side])
        return F.when(F.size(words) >= n_words, F.struct(*fields))

    gaps = {
        "before": F.reverse(F.regexp_extract(F.reverse(before), f"^{_GAP_PATTERN}", 0)),
        "after": F.regexp_extract(after, f"^{_GAP_PATTERN}", 0),
    }
    left, right = _words(before), _words(after)
    patterns = build_pattern("before", left, -1, 1), build_pattern(
        "before", left, -2, 2
    )
    return F.array_compact(F.array(*patterns, build_pattern("after", right, 1, 2)))


def _extract_punctuation(gap: Column) -> Column:
    return F.regexp_replace(gap, r"(?U)\s", "").alias("punctuation")


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Build the pattern-instance graph, pruning patterns too rare or too generic to be trusted.

    Return the edges and the occurrences of the pattern phrases; see :func:`_locate_phrases`.
    """
    pattern_uses = mentions.select(
        "instance", "is_seed", "copies", F.inline("patterns")
    )
    edges = scratch.materialize(
        pattern_uses.groupBy("side", "words", "instance").agg(
            F.max("is_seed").alias("is_seed"), F.sum("copies").alias("uses")
        )
    )
    patterns = edges.groupBy("side", "words").agg(
        F.count("*").alias("n_instances"), F.sum("uses").alias("uses")
    )
    patterns = patterns.filter(F.col("n_instances") >= settings.min_support)
    patterns = scratch.materialize(
        patterns.withColumn("phrase", _hash_pattern_phrase())
    )
    is_specific = F.col("uses") >= settings.min_slot_share * F.col("count")
    # Sample counts are a lower bound on corpus counts, so pruning is safe with any sample.
    sample_counts = _count_phrases(
        docs.sample(_FIRST_COUNT_SHARE, seed=0), patterns.select("phrase")
    )
    remaining = patterns.join(sample_counts, "phrase", "left").filter(
        F.isnull("count") | is_specific
    )
    patterns = scratch.materialize(remaining.drop("count"))
    occurrences = scratch.materialize(_locate_phrases(docs, patterns.select("phrase")))
    counts = occurrences.groupBy("phrase").agg(F.sum("count").alias("count"))
    specific_patterns = (
        patterns.join(counts, "phrase").filter(is_specific).select("side", "words")
    )
    edges = edges.join(scratch.materialize(specific_patterns), ["side", "words"])
    return scratch.materialize(edges), occurrences


def _hash_pattern_phrase() -> Column:
    return F.xxhash64(F.split("words", " "))


def _extract_phrases(docs: DataFrame, *kept: str) -> DataFrame:
    """Return the hash of every unigram and bigram as ``phrase``, with the ``kept`` columns."""
    words = docs.select(*kept, _words(text_or_empty()).alias("word"))
    words = words.withColumn("next", F.slice("word", 2, F.size("word")))
    pairs = words.select(*kept, F.inline(F.arrays_zip("word", "next")))
    bigram_hash = F.when(F.col("next").isNotNull(), F.xxhash64("word", "next"))
    return pairs.select(
        *kept, F.explode(F.array(F.xxhash64("word"), bigram_hash)).alias("phrase")
    )


def _count_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the occurrences of each of ``phrases`` (unigram or bigram hashes) in the corpus."""
    # Spark pushes a broadcast join below the count; otherwise partial counts precede the shuffle.
    counts = _extract_phrases(docs).groupBy("phrase").count()
    return counts.join(broadcast_if_small(phrases), "phrase", "semi")


def _locate_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the ``count`` of each of ``phrases`` per text ``digest``.

    A bitmap filter drops most other phrases before the shuffle. Its size is bounded regardless of
    the number of ``phrases``.
    """
    block = F.shiftrightunsigned("phrase", 64 - _BITMAP_BLOCK_BITS)
    bit = F.expr("shiftleft(1L, int(phrase & 63))")
    bitmap = phrases.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits"))
    in_bitmap = (block == F.col("block")) & (bit.bitwiseAND(F.col("bits")) != 0)
    texts = docs.select(text_digest().alias("digest"), "text")
    prefiltered = _extract_phrases(texts, "digest").join(
        F.broadcast(bitmap), in_bitmap, "semi"
    )
    return (
        prefiltered.groupBy("phrase", "digest").count().join(phrases, "phrase", "semi")
    )


def _find_trusted_patterns(
    edges: DataFrame, settings: BootstrapSettings, scratch: Scratch
) -> DataFrame:
    """Alternately score patterns and instances. Converges because confidences never decrease."""
    scored_edges = edges.withColumn("learned", F.lit(0.0))
    n_trusted = 0
    while True:
        instance_confidence = F.when(F.col("is_seed"), 1.0).otherwise(
            F.coalesce("learned", F.lit(0.0))
        )
        patterns = scored_edges.groupBy("side", "words").agg(
            F.count_if(instance_confidence > 0).alias("support"),
            F.round(F.sum(instance_confidence) / (F.count("*") + 1), 9).alias(
                "confidence"
            ),
        )
        is_trusted = (F.col("support") >= settings.min_support) & (
            F.col("confidence") >= settings.min_confidence
        )
        trusted = scratch.materialize(patterns.filter(is_trusted).drop("support"))
        prev_n_trusted = n_trusted
        n_trusted = trusted.count()
        if n_trusted == prev_n_trusted:
            return trusted
        by_instance = edges.join(trusted, ["side", "words"]).groupBy("instance")
        instances = scratch.materialize(
            by_instance.agg(F.max("confidence").alias("learned"))
        )
        scored_edges = edges.join(instances, "instance", "left")


def _slot_searches(
    docs: DataFrame, patterns: DataFrame, occurrences: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair each text with every pattern whose full phrase it contains.

    The number of patterns grows with the corpus and many share a common word, so using a single
    word as the join key would take quadratic time.
    """
    pattern_phrases = patterns.select(
        "side", "words", _hash_pattern_phrase().alias("phrase")
    )
    by_digest = occurrences.join(broadcast_if_small(pattern_phrases), "phrase").groupBy(
        "digest"
    )
    by_digest = by_digest.agg(
        F.collect_set(F.struct("side", "words")).alias("patterns")
    )
    texts = docs.select(text_digest().alias("digest"), "text")
    searches = texts.join(broadcast_if_small(scratch.materialize(by_digest)), "digest")
    return searches.select("digest", "text", F.inline("patterns"))


def _extract_slot_tokens(
    docs: DataFrame,
    patterns: DataFrame,
    occurrences: DataFrame,
    mentions: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``digest``, ``start`` and ``end`` of the tokens in the slots of ``patterns``."""
    searches = _slot_searches(docs, patterns, occurrences, scratch)
    slots = searches.select(
        "digest", "side", "words", F.inline(_find_slot_matches())
    ).select(
        "digest",
        "side",
        "words",
        "start",
        "end",
        F.col("token").rlike(r"^[\p{L}\p{M}]++$").alias("is_word"),
        _extract_punctuation(F.col("gap")),
    )
    known_contexts = mentions.select(F.inline("patterns")).distinct()
    known_contexts = scratch.materialize(
        known_contexts.join(patterns, ["side", "words"])
    )
    slots = slots.join(
        broadcast_if_small(known_contexts), ["side", "words", "punctuation"], "left"
    )
    is_reported = ~F.col("is_word") | F.col("confidence").isNotNull()
    return slots.filter(is_reported).select("digest", "start", "end").distinct()


def _find_slot_matches() -> Column:
    """Return each slot's ``start``, ``end``, ``token`` and ``gap`` to the pattern phrase.

    Each text is scanned once per pattern, and tokens are matched only next to the phrase. The token
    and gap regexes are symmetric, so phrases that follow a slot are matched against the reversed
    text.
    """
    is_before = F.col("side") == "before"

    def reverse_if_after(text: Column) -> Column:
        return F.when(is_before, text).otherwise(F.reverse(text))

    def build_slots(parts: Column, segment_ends: Column) -> Column:
        def build_slot(_: Column, index: Column) -> Column:
            context, gap, token = (parts[4 * index + offset] for offset in (1, 2, 3))
            token_offset = segment_ends[index] + F.length(context) + F.length(gap)
            offset_from_end = (
                F.element_at(segment_ends, -1) - token_offset - F.length(token)
            )
            start = F.when(is_before, token_offset).otherwise(offset_from_end)
            return F.struct(
                start.alias("start"),
                (start + F.length(token)).alias("end"),
                reverse_if_after(token).alias("token"),
                reverse_if_after(gap).alias("gap"),
            )

        return F.transform(F.slice(segment_ends, 2, F.size(segment_ends)), build_slot)

    def parse_slots(parts: Column) -> Column:
        segments = F.filter(parts, lambda _, index: index % 4 == 0)
        return let(
            running_lengths(segments),
            lambda segment_ends: build_slots(parts, segment_ends),
        )

    # Use a lookahead because matches may overlap. The capture groups are inserted at the start of
    # each match, so every fourth part of the split result is a segment of the text itself.
    phrase = F.array_join(
        F.split(reverse_if_after(F.col("words")), " "), _WORD_SEPARATOR_PATTERN
    )
    regex = F.printf(
        F.lit(rf"(?=((?iu:%s))({_GAP_PATTERN})({_TOKEN_PATTERN}))(?<!\p{{L}})"), phrase
    )
    text = reverse_if_after(F.replace("text", F.lit(_MARKER), F.lit("\n")))
    delimited = F.regexp_replace(
        text, regex, F.lit(_MARKER.join(["", "$1", "$2", "$3", ""]))
    )
    return let(F.split(delimited, _MARKER), parse_slots)


def _add_non_overlapping_slots(
    found: DataFrame, slots: DataFrame, fixed: DataFrame
) -> DataFrame:
    """Return the ``found`` spans plus ``slots`` that overlap no other span, including ``fixed``."""
    found, slots, fixed = (
        df.select("digest", "start", "end", F.lit(source).alias("source"))
        for source, df in {"found": found, "slot": slots, "fixed": fixed}.items()
    )
    spans = (
        found.union(slots)
        .union(fixed)
        .withColumn("overlaps", _overlaps_another("source"))
    )
    source = F.col("source")
    return spans.filter((source == "found") | ((source == "slot") & ~F.col("overlaps")))
