"""Secret scans that link the parts of a credential, in built-in functions only.

A credential has up to three roles: an identifier, a secret and an endpoint. Strong patterns are reported wherever they
match. Weak ones, such as a user name, an address or a random-looking word, are ordinary on their own, and are reported
only if a complementary part lies nearby in the same scope. Scopes are separated by blank lines.

The texts are scanned once and never shuffled; everything after that works on the positions of the matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskloom.llm.tables import stored, select_texts


@dataclass(frozen=True)
class Pattern:
    """The leftmost non-overlapping matches of a Java regular expression, which must not match an empty text.

    A match's span is its ``group``, which must end where the match does. Spans shorter than ``least`` are dropped.
    ``cue`` is a cheaper expression that every match contains; texts without it are spared the search. With ``whole``,
    a span is still measured and linked by its group, but reported from where its match begins.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint", "boundary"]
    regex: str
    group: int = 0
    least: int = 1
    strong: bool = False
    cue: str | None = None
    whole: bool = False


def assignment_pattern(
    kind: str, role: str, names: str, value: str, least: int, strong: bool = False
) -> Pattern:
    """The ``value`` that a colon or an equals sign gives to one of ``names``, in either case and possibly in quotes."""
    return Pattern(
        kind,
        role,
        rf"""(?i)({names})["']?\x20*[:=]\x20*["']?({value})""",
        2,
        least,
        strong,
        cue="[:=]",
    )


_KEY_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_MIXED_TOKEN_REGEX = rf"(?<!{_KEY_CHAR_CLASS})(?={_KEY_CHAR_CLASS}{{20}})(?={_KEY_CHAR_CLASS}*\d)(?={_KEY_CHAR_CLASS}*[a-z])(?={_KEY_CHAR_CLASS}*[A-Z]){_KEY_CHAR_CLASS}+=*"

STRONG_PATTERNS = (
    assignment_pattern(
        "assign",
        "secret",
        "password|passwd|secret|token|api_?key",
        "[A-Za-z0-9+/_.=-]+",
        12,
        strong=True,
    ),
    Pattern("access", "identifier", "AKIA[A-Z0-9]{14,}", strong=True),
    Pattern("hex", "secret", "[0-9a-f]{16,}", strong=True),
)
WEAK_PATTERNS = (
    assignment_pattern(
        "login",
        "identifier",
        "user(?:_?name)?|login|(?:client|account|key)_?id",
        r"[\w.@-]+",
        3,
    ),
    assignment_pattern(
        "password",
        "secret",
        "pass(?:word|wd)?|pwd|secret|token|key",
        r"""[^\s"',;]+""",
        6,
    ),
    Pattern("random", "secret", _MIXED_TOKEN_REGEX, cue=r"\d"),
    Pattern(
        "url", "endpoint", r"""://([^\s"'<>/]*[\w\]])""", group=1, least=3, cue="[:=]"
    ),
    assignment_pattern(
        "host",
        "endpoint",
        "host(?:name)?|server|endpoint",
        r"[\w.-]++(?::\d+)?(?!://)",
        3,
    ),
)
_BLANK_LINE = Pattern("blank line", "boundary", r"\n[\x20\t\r]*\n")

# Which roles vouch for a weak part. A name beside an address is no credential as long as there is no secret.
_COMPLEMENTARY_ROLES_SQL = "own.role <> near.role AND 'secret' IN (own.role, near.role)"


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[Pattern] = STRONG_PATTERNS + WEAK_PATTERNS,
    reach: int = 256,
) -> DataFrame:
    """Each ``doc_id`` with its ``spans``, sorted by start and then in the order of ``patterns``.

    A span has ``start`` and ``end`` (code points from 0, end exclusive), ``kind``, ``role``, ``strong``, and ``linked``
    if at most ``reach`` code points lie between it and a complementary part in its scope. A weak span is reported only
    if it is linked and no earlier pattern gives the same span.

    Every input row gives one row from its own whole text, so repeated rows repeat and ``doc_id`` may be null. A null or
    empty text has no spans. Other columns are ignored.
    """
    patterns = [*patterns, _BLANK_LINE]
    matches = concat(
        *(_matches(pattern, number) for number, pattern in enumerate(patterns))
    )
    # Storing the scan also fixes each row's number for all later reads.
    numbered = select_texts(docs, monotonically_increasing_id().alias("row"))
    scanned = stored(numbered.select("row", "doc_id", matches.alias("matches")))
    start = (col("start") - col("lead")).alias("start")
    span = struct(start, "pattern", "end", "kind", "role", "strong", "linked")
    reported = (
        _flag_linked_spans(stored(_explode_spans(scanned, patterns)), reach)
        .filter("strong OR linked")
        .groupBy("row")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    spans = transform(
        coalesce("spans", array()), lambda found: found.dropFields("pattern")
    )
    return scanned.join(reported, "row", "left").select("doc_id", spans.alias("spans"))


def _matches(pattern: Pattern, number: int) -> Column:
    """For each match, the length of its span and how far its end lies beyond the end of the match before."""
    regex = lit(pattern.regex)
    gaps = split("text", pattern.regex)
    wholes = regexp_extract_all("text", regex, 0)
    spans = (
        regexp_extract_all("text", regex, pattern.group)
        if pattern.group
        else array(lit(None).cast("string"))
    )
    pieces = arrays_zip(gaps.alias("gap"), wholes.alias("whole"), spans.alias("span"))

    def measured(piece: Column, index: Column) -> Column:
        length = F.length(coalesce(piece["span"], piece["whole"]))
        return struct(
            lit(number).alias("pattern"),
            index.alias("index"),
            (F.length(piece["gap"]) + F.length(piece["whole"])).alias("advance"),
            length.alias("length"),
            (F.length(piece["whole"]) - length if pattern.whole else lit(0)).alias(
                "lead"
            ),
        )

    found = transform(
        F.filter(pieces, lambda piece: piece["whole"].isNotNull()), measured
    )
    return when(col("text").rlike(pattern.cue or pattern.regex), found).otherwise(
        array()
    )


def _explode_spans(scanned: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """One row per span, with its position, the number of its scope and what its pattern says about it."""
    so_far = (
        Window.partitionBy("row", "pattern")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_text = Window.partitionBy("row").orderBy("start", "end", "pattern")
    traits = {
        name: lit([getattr(pattern, name) for pattern in patterns])[col("pattern")]
        for name in ("kind", "role", "least", "strong")
    }
    place = struct("start", "end")
    return (
        scanned.select("row", inline("matches"))
        .repartition("row")
        .withColumns({"end": F.sum("advance").over(so_far), **traits})
        .filter("length >= least")
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(col("role") == "boundary").over(in_text))
        .withColumn("again", lag(place).over(in_text).eqNullSafe(place))
        .filter("role <> 'boundary' AND (strong OR NOT again)")
        .select(
            "row", "scope", "start", "end", "lead", "pattern", "kind", "role", "strong"
        )
    )


def _flag_linked_spans(parts: DataFrame, reach: int) -> DataFrame:
    """``parts`` with ``linked``, by an interval join on stretches of text that are ``reach`` long.

    A part belongs to every stretch that it touches. If any part of a stretch is within reach, the one that starts first
    or the one that ends last is. Each stretch of a part therefore meets at most one row per role from each of three
    stretches, however densely the text is packed with credentials.
    """
    touched = sequence(floor(col("start") / reach), floor(col("end") / reach))
    placed = parts.withColumn("stretch", explode(touched))
    extents = (
        placed.groupBy("row", "scope", "stretch", "role")
        .agg(
            (F.min("start") - reach).alias("first"),
            (F.max("end") + reach).alias("last"),
        )
        .withColumn("stretch", expr("explode(sequence(stretch - 1, stretch + 1))"))
    )
    same_stretch = " AND ".join(
        f"own.{name} = near.{name}" for name in ("row", "scope", "stretch")
    )
    nearby = expr(
        f"{same_stretch} AND own.end >= near.first AND own.start <= near.last AND {_COMPLEMENTARY_ROLES_SQL}"
    )
    return (
        placed.alias("own")
        .join(extents.alias("near"), nearby, "left")
        .groupBy(*(f"own.{name}" for name in parts.columns))
        .agg((count("near.role") > 0).alias("linked"))
    )
