"""Finding credentials in texts, entirely in the JVM.

Three patterns find the secrets that announce themselves. Every other long token goes through the tests of
:mod:`passbook.llm.randomness`, and is reported unless they show that it is not random.

How much a p-value says depends on the token's length, so the Benjamini-Hochberg procedure sets one threshold per
encoding and band of lengths, over the whole corpus. Where most tokens are words the threshold is high and dismisses
them. Where most are keys it is low and keeps nearly all. In each band, truly random tokens are expected to be at most
the chosen share of those dismissed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from passbook.llm import randomness
from passbook.llm.columns import let, running_totals
from passbook.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A secret is a whole match of ``pattern`` whose ``group`` has ``min_chars`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Values assigned to a telling name, cloud access key ids, and long runs of hexadecimal digits.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
RANDOM = "random"

# A token that mixes the signs of both kinds of base 64 is read in pieces: with neither kind of sign, and with each.
_READINGS = ("[A-Za-z0-9]", "[A-Za-z0-9+/]", "[A-Za-z0-9_-]")

# P-values are counted on a logarithmic grid with so many steps per factor of ten, down to 1e-20.
_STEPS_PER_DECADE = 50
_LAST_STEP = 20 * _STEPS_PER_DECADE


def find_secrets(
    documents: DataFrame, min_token_chars: int = 16, false_dismissals: float = 0.02
) -> DataFrame:
    """For each row, ``doc_id`` and its ``secrets``: ``kind``, ``start`` and ``end`` in code points, the end excluded.

    They are ordered by start and then by kind, as in :data:`RULES` with ``random`` last. Matches of one kind are the
    leftmost that do not overlap; those of different kinds may overlap. Tokens of ``min_token_chars`` or more are
    tested, with ``false_dismissals`` as the false discovery rate of calling a token not random. A token whose signs
    fit no one encoding, such as a URL path, is tested in pieces, and random pieces that overlap make one span.

    An ``assign`` span runs from the telling name to the end of its value.

    A null or empty text has no secrets. Rows with a null or repeated ``doc_id`` each get their own result. An empty
    table gives no rows, and other columns are ignored.
    """
    text = coalesce("text", lit(""))
    matched = concat(
        *[_find_rule_spans(text, order, rule) for order, rule in enumerate(RULES)]
    )
    tested = _score_tokens(text, min_token_chars)
    scanned = materialize(
        documents.select("doc_id", matched.alias("matched"), tested.alias("tested")),
        "tokens",
    )

    # There is one threshold per encoding and power of two, so fewer than 200.
    limits = _benjamini_hochberg_cutoffs(
        scanned.select(inline("tested")), false_dismissals
    ).collect()
    dismissed_from = create_map(
        *[lit(value) for limit in limits for value in limit]
    ).cast("map<string, int>")
    random = F.filter(
        "tested",
        lambda token: coalesce(
            token["step"] < dismissed_from[token["band"]], lit(True)
        ),
    )
    spans = sort_array(concat("matched", let(random, _merge_spans)))
    return scanned.select(
        "doc_id",
        transform(spans, lambda span: span.dropFields("order")).alias("secrets"),
    )


def _span_struct(kind: str, order: int, length: Column, end: Column) -> Column:
    fields = {"start": end - length, "order": lit(order), "end": end, "kind": lit(kind)}
    return struct(*[value.alias(name) for name, value in fields.items()])


def _transform_matches(
    text: Column, pattern: str, describe: Callable[[Column, Column], Column]
) -> Column:
    """What ``describe`` makes of each match and the position of its end, without the nulls."""

    def place(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(F.split(text, pattern), 1, size(matches))
        ).otherwise(array())
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        return array_compact(zip_with(matches, ends, describe))

    return let(regexp_extract_all(text, lit(pattern), 0), place)


def _find_rule_spans(text: Column, order: int, rule: SecretRule) -> Column:
    def describe(match: Column, end: Column) -> Column:
        length = F.length(
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return when(
            length >= rule.min_chars,
            _span_struct(rule.kind, order, F.length(match), end),
        )

    return _transform_matches(text, rule.pattern, describe)


def _score_tokens(text: Column, min_chars: int) -> Column:
    """The ``span``, the ``band`` of encoding and length, and the p-value's ``step`` of each token in an encoding."""

    def pieces(match: Column, end: Column) -> Column:
        def placed(piece: Column, piece_end: Column) -> Column:
            return struct(piece.alias("match"), piece_end.alias("end"))

        def split(start: Column) -> Column:
            patterns = [f"{reading}{{{min_chars},}}={{0,2}}" for reading in _READINGS]
            found = [
                _transform_matches(
                    match, pattern, lambda piece, at: placed(piece, start + at)
                )
                for pattern in patterns
            ]
            return array_distinct(concat(*found))

        is_mixed = match.rlike("[+/]") & match.rlike("[_-]")
        return when(is_mixed, let(end - F.length(match), split)).otherwise(
            array(placed(match, end))
        )

    def describe(match: Column, end: Column) -> Column:
        token = btrim(match, lit("="))

        def test(encoding: Column) -> Column:
            p_value = randomness.combine_p_values(
                randomness.run_randomness_tests(token, encoding)
            )
            step = least(
                floor(-_STEPS_PER_DECADE * log10(p_value)), lit(_LAST_STEP)
            ).cast("int")
            band = concat_ws("/", encoding, floor(log2(F.length(token))))
            span = _span_struct(RANDOM, len(RULES), F.length(match), end)
            return when(
                encoding.isNotNull(),
                struct(span.alias("span"), band.alias("band"), step.alias("step")),
            )

        return let(randomness.infer_encoding(token), test)

    tokens = flatten(
        _transform_matches(
            text, rf"(?<![\w+/-])[\w+/-]{{{min_chars},}}={{0,2}}", pieces
        )
    )
    return array_compact(
        transform(tokens, lambda token: describe(token["match"], token["end"]))
    )


def _merge_spans(tokens: Column) -> Column:
    """The spans of random tokens, with those that overlap joined."""

    def merge(starts: Column, ends: Column) -> Column:
        firsts = F.filter(
            starts, lambda start, n: start >= coalesce(get(ends, n - 1), start)
        )
        lasts = F.filter(ends, lambda end, n: end <= coalesce(get(starts, n + 1), end))
        return zip_with(
            firsts,
            lasts,
            lambda start, end: _span_struct(RANDOM, len(RULES), end - start, end),
        )

    starts, ends = (sort_array(tokens["span"][side]) for side in ("start", "end"))
    return let(starts, lambda lows: let(ends, lambda highs: merge(lows, highs)))


def _benjamini_hochberg_cutoffs(tokens: DataFrame, rate: float) -> DataFrame:
    """Per band, the step of the greatest p-value that is at most ``rate`` times its share of the band's ranks."""
    band = Window.partitionBy("band")
    share = F.sum("count").over(band.orderBy(desc("step"))) / F.sum("count").over(band)
    steps = tokens.groupBy("band", "step").count().withColumn("share", share)
    significant = F.pow(lit(10.0), -col("step") / _STEPS_PER_DECADE) <= rate * col(
        "share"
    )
    return steps.filter(significant).groupBy("band").agg(F.min("step"))
