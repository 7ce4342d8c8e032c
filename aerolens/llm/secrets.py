"""Finding credentials in documents through an inverted index of trigrams.

Each rule is a regular expression. Its literal parts give the trigrams that a
text must hold to match, so the rule's expression only runs on texts in which
the index finds them. Rules without such trigrams search every text. All work is
done by Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """Finds ``pattern``, leftmost first and without overlaps, then drops short findings.

    A finding stays if ``group`` of the pattern (0 for all of it) has at least
    ``least`` characters.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Published formats of keys and tokens.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"""[A-Za-z][A-Za-z0-9+.-]*://[^\s/:@"']+:[^\s/@"']+@"""),
)

_NO_SPANS = "array<struct<start:int,rule:int,end:int>>"
_BLOCK = 512


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sums(numbers: Column) -> Column:
    start = F.array(F.lit(0))
    return F.aggregate(numbers, start, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def _running_sums(numbers: Column) -> Column:
    """Sums of the first 1, 2, ... of ``numbers`` (not empty).

    A sum over all at once would copy the result for each number, so blocks are summed first.
    """
    last = F.floor((F.size(numbers) - 1) / F.lit(_BLOCK)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: _sums(F.slice(numbers, i * _BLOCK + 1, _BLOCK)))

    def whole(blocks: Column) -> Column:
        before = _sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return _let(before, lambda before: F.flatten(F.transform(blocks, lambda b, i: F.transform(
            F.slice(b, 2, F.size(b) - 1), lambda x: x + before[i]))))

    return _let(blocks, whole)


def _lengths(texts: Column) -> Column:
    return F.transform(texts, F.char_length)


def spans(text: Column, rule: Rule, number: int) -> Column:
    """Where ``rule`` finds something in ``text``: an array of (start, rule, end) in characters.

    ``end`` is the position after the last character. A text without findings gives an empty array.
    """
    pattern = F.lit(rule.pattern)
    parts = F.struct(
        _lengths(F.split(text, rule.pattern, -1)).alias("between"),
        _lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("found"),
        _lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("value"),
    )

    def place(p: Column) -> Column:
        found, n = p["found"], F.size(p["found"])
        steps = F.zip_with(F.slice(p["between"], 1, n), F.concat(F.array(F.lit(0)), F.slice(found, 1, n - 1)), lambda a, b: a + b)
        placed = _let(steps, lambda s: F.transform(_running_sums(s), lambda at, i: F.when(
            p["value"][i] >= rule.least, F.struct(at.alias("start"), F.lit(number).alias("rule"), (at + found[i]).alias("end")))))
        return F.array_compact(placed)

    none = F.array().cast(_NO_SPANS)
    return F.when(text.rlike(rule.pattern), _let(parts, place).cast(_NO_SPANS)).otherwise(none)


def trigram_index(texts: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Postings: a row (trigram, doc_id, text_hash) for each text that holds one of ``trigrams`` in any case.

    Only trigrams that some rule asks for are indexed; these decide every rule,
    and the index stays small beside the texts.
    """
    lower = texts.select("doc_id", "text_hash", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in sorted(trigrams))))
    return lower.select(F.explode(held).alias("trigram"), "doc_id", "text_hash")


def candidates(index: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """Intersect the postings: doc_id, text_hash and ``rules``, the numbers of the rules that may match the text."""
    held = index.groupBy("doc_id", "text_hash").agg(F.collect_set("trigram").alias("held"))
    may = []
    for number, clauses in queries.items():
        met = F.lit(False)
        for clause in clauses:
            wanted = F.array(*(F.lit(t) for t in sorted(clause)))
            met = met | (F.size(F.array_except(wanted, "held")) == 0)
        may.append(F.when(met, F.lit(number)))
    return held.select("doc_id", "text_hash", F.array_compact(F.array(*may)).alias("rules")).where(F.size("rules") > 0)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Credentials in whole texts: ``doc_id`` and ``secrets``, an array of (kind, start, end) in order of place.

    Places are counted in characters (code points), ``end`` is the one after the
    last. Findings of different rules may overlap; those at the same start come
    in the order of the rules. Each row of ``documents`` gives one row, also if
    it repeats or has no doc_id; a null or empty text holds no secrets, and an
    empty table gives no rows. Other columns are ignored. A text with many
    findings costs little more than its length.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    indexed = {i: clauses for i, clauses in queries.items() if clauses}
    everywhere = [spans(F.col("text"), rules[i], i) for i in queries if i not in indexed]
    none = F.array().cast(_NO_SPANS)
    out = texts.select("doc_id", "text_hash", F.concat(none, *everywhere).alias("everywhere"))
    if indexed:
        index = stored(trigram_index(texts, {t for clauses in indexed.values() for c in clauses for t in c}), "trigrams")
        may = candidates(index, indexed).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "rules")
        same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
        checked = [F.when(F.array_contains("rules", i), spans(F.col("text"), rules[i], i)).otherwise(none) for i in indexed]
        verified = texts.join(may, same).select("id", "hash", F.concat(*checked).alias("verified"))
        verified = verified.where(F.size("verified") > 0).dropDuplicates(["id", "hash"])
        out = out.join(verified, same, "left")
        found = F.concat("everywhere", F.coalesce("verified", none))
    else:
        found = F.col("everywhere")
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    named = F.transform(F.array_sort(found), lambda s: F.struct(kinds[s["rule"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return out.select("doc_id", named.alias("secrets"))
