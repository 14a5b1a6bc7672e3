"""Rule-driven standardisation of free-text answers.

Value rules are configuration held in a table (`value_rules`): each rule has a
field, an order (step, then rule_id), a match kind, a pattern, a replacement and
an optional email-domain condition. Match kinds, applied to the current value v:

  exact     v becomes replacement when v equals pattern
  junk      v becomes the sentinel 'NA' when v equals pattern
  replace   every occurrence of pattern in v becomes replacement
  contains  v becomes replacement when v contains pattern
  suffix    v becomes replacement when v ends with pattern
  regex     v becomes replacement when the regular expression occurs in v

A rule with an email domain fires only when the row's email domain equals it
exactly.

Rules for whole values (exact, junk) can be many, as people add one for each
spelling. They stay a table, and answers meet theirs in an equi-join. Pattern
rules must each look at every answer; they are read on the driver and become one
fold expression, which grows linearly with them. Both take turns in the rules'
order: whole-value rules between two pattern rules form a lot, looked up at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.text import normalize_text, title_case
from kesan.session import materialize

WHOLE_KINDS = ("exact", "junk")
PATTERN_KINDS = ("replace", "contains", "suffix", "regex")
MATCH_KINDS = (*WHOLE_KINDS, *PATTERN_KINDS)


@dataclass(frozen=True)
class ValueRule:
    rule_id: int
    field: str
    step: int
    match_kind: str
    pattern: str
    replacement: str | None
    email_domain: str | None


@dataclass(frozen=True)
class ValueRules:
    """A rule table, ready to apply.

    table: the rules as given. patterns: its pattern rules in order. whole: one
    row for each field, lot and pattern of whole-value rules, with these rules in
    order. rounds: for each (field, lot) that has rules, how many of them can
    follow on one another, each matching what the one before it gave.
    """

    table: DataFrame
    patterns: tuple[ValueRule, ...]
    whole: DataFrame
    rounds: dict[tuple[str, int], int]

    def apply(self, df: DataFrame, target: str, value: Column, field: str, kinds: tuple[str, ...] = MATCH_KINDS,
              domain: str | None = None) -> DataFrame:
        """`df` with a column `target`: `value` after the field's rules of the given kinds.

        domain: the column with the email domain; without it, rules that have a
        domain condition never fire. Null values stay null.
        """
        df = df.withColumn(target, value.cast("string"))
        patterns, waiting = [p for p in self.patterns if p.field == field], []
        for lot in range(len(patterns) + 1):
            if (field, lot) in self.rounds and set(kinds) & set(WHOLE_KINDS):
                df = df.withColumn(target, apply_rules(F.col(target), tuple(waiting), domain and F.col(domain)))
                df, waiting = self._look_up(df, target, field, lot, kinds, domain), []
            waiting += [p for p in patterns[lot:lot + 1] if p.match_kind in kinds]
        return df.withColumn(target, apply_rules(F.col(target), tuple(waiting), domain and F.col(domain)))

    def _look_up(self, df: DataFrame, target: str, field: str, lot: int, kinds: tuple[str, ...], domain: str | None) -> DataFrame:
        rules = self.whole.where((F.col("field") == field) & (F.col("lot") == lot)).select(
            F.col("pattern").alias("__pattern"), F.col("found").alias("__found"))
        row_domain = F.col(domain) if domain else F.lit(None).cast("string")

        def fires(rule: Column) -> Column:
            free = rule["email_domain"].isNull() | (rule["email_domain"] == row_domain)
            later = F.col("__last").isNull() | (rule["at"] > F.col("__last"))
            return free & later & rule["match_kind"].isin(*kinds)

        df = df.withColumn("__last", F.lit(None).cast(self.whole.schema["found"].dataType.elementType["at"].dataType))
        for _ in range(self.rounds[field, lot]):
            first = F.get(F.filter("__found", fires), F.lit(0))
            df = df.join(rules, F.col(target) == F.col("__pattern"), "left").withColumn("__rule", first).withColumns({
                target: F.when(F.col("__rule").isNotNull(), F.col("__rule.replacement")).otherwise(F.col(target)),
                "__last": F.coalesce("__rule.at", "__last")}).drop("__pattern", "__found", "__rule")
        return df.drop("__last")

    def standardise(self, df: DataFrame, target: str, value: Column, field: str, domain: str | None = None) -> DataFrame:
        """`df` with a column `target`: the answer normalised (institutions and
        programmes), after all rules of its field, in title case."""
        spec = config.RULE_FIELDS[field]
        df = self.apply(df, target, normalize_text(value) if spec["normalize"] else value, field, domain=domain)
        return df.withColumn(target, title_case(F.col(target))) if spec["title"] else df


def load_value_rules(table: DataFrame) -> ValueRules:
    """Sort a value-rule table into pattern rules and lots of whole-value rules."""
    is_whole = F.coalesce("match_kind", F.lit("")).isin(*WHOLE_KINDS)
    patterns = []
    for r in table.where(~is_whole).select(*ValueRule.__dataclass_fields__).collect():
        if r.match_kind not in PATTERN_KINDS:
            raise ValueError(f"unknown match kind {r.match_kind!r} in rule {r.rule_id}")
        patterns.append(ValueRule(**r.asDict()))
    patterns.sort(key=lambda r: (r.field, r.step, r.rule_id))
    at = F.struct("step", "rule_id")
    before = [((F.col("field") == p.field) & (F.struct(F.lit(p.step).alias("step"), F.lit(p.rule_id).alias("rule_id")) < at)).cast("int")
              for p in patterns]
    rules = table.where(is_whole).select(
        "field", reduce(Column.__add__, before, F.lit(0)).alias("lot"), "pattern", at.alias("at"), "match_kind", "email_domain",
        F.when(F.col("match_kind") == "junk", config.SENTINEL).otherwise(F.col("replacement")).alias("replacement"))
    whole = materialize(rules.groupBy("field", "lot", "pattern").agg(F.array_sort(F.collect_set(
        F.struct("at", "match_kind", "email_domain", "replacement"))).alias("found")), "value-rules")
    return ValueRules(table, tuple(patterns), whole, _rounds(whole))


def _rounds(whole: DataFrame) -> dict[tuple[str, int], int]:
    """For each field and lot, the length of the longest chain of rules that match one another's results."""
    rules = whole.select("field", "lot", "pattern", F.inline("found")).select("field", "lot", "pattern", "at", "replacement")
    later = rules.select("field", "lot", F.col("pattern").alias("replacement"), F.col("at").alias("next_at"), F.col("replacement").alias("next"))
    rounds, ends = {}, rules.select("field", "lot", "at", "replacement")
    while True:
        followed = ends.join(later, ["field", "lot", "replacement"], "left")
        lots = followed.groupBy("field", "lot").agg(F.max(F.coalesce(F.col("next_at") > F.col("at"), F.lit(False))).alias("more")).collect()
        for x in lots:
            rounds[x.field, x.lot] = rounds.get((x.field, x.lot), 0) + 1
        if not any(x.more for x in lots):
            return rounds
        ends = followed.where("next_at > at").groupBy("field", "lot", F.col("next").alias("replacement")).agg(F.min("next_at").alias("at"))


def apply_rules(value: Column, rules: tuple[ValueRule, ...], domain: Column | None = None) -> Column:
    """Apply a few ordered value rules to `value` as one fold expression.

    `domain` is the row's email domain; without it, rules carrying a domain
    condition never fire.
    """
    if not rules:
        return value
    arr = F.array(*[
        F.struct(
            F.lit(r.match_kind).alias("k"),
            F.lit(r.pattern).cast("string").alias("p"),
            F.lit(r.replacement).cast("string").alias("r"),
            F.lit(r.email_domain).cast("string").alias("d"),
        )
        for r in rules
    ])
    row_domain = domain if domain is not None else F.lit(None).cast("string")

    def step(v: Column, r: Column) -> Column:
        fires = r["d"].isNull() | (r["d"] == row_domain)
        return (
            F.when(fires & (r["k"] == "replace"), F.replace(v, r["p"], r["r"]))
            .when(fires & (r["k"] == "exact") & (v == r["p"]), r["r"])
            .when(fires & (r["k"] == "contains") & v.contains(r["p"]), r["r"])
            .when(fires & (r["k"] == "suffix") & v.endswith(r["p"]), r["r"])
            .when(fires & (r["k"] == "junk") & (v == r["p"]), F.lit(config.SENTINEL))
            .when(fires & (r["k"] == "regex") & F.rlike(v, F.when(r["k"] == "regex", r["p"])), r["r"])
            .otherwise(v)
        )

    return F.aggregate(arr, value.cast("string"), step)


def expand_abbreviation(c: Column, short: str = "univ ", full: str = "universitas ") -> Column:
    """Literal substring expansion: 'univ lembah sagara' -> 'universitas lembah sagara'."""
    return F.replace(c, F.lit(short), F.lit(full))
