"""Quality rules as a short-circuit cascade, entirely in SQL functions.

A document is dropped by the first rule that rejects it, so the order of the rules decides the cost and
never the verdict. A sample shows what each rule costs and rejects; the best rejection per cost goes first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.frames import select_id_and_text
from matchframe.llm.text import Measures, with_text_measures

# True for a document that must go. Null counts as false.
Rule = Callable[[Measures], Column]

RULES: dict[str, Rule] = {
    "too_few_words": lambda doc: doc["n_words"] < 50,
    "repeated_phrases": lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"],
    "repeated_lines": lambda doc: 100 * doc["n_dup_lines"] > 50 * doc["n_lines"],
    "many_symbols": lambda doc: 100 * doc["n_symbols"] > 10 * doc["n_words"],
    "mostly_capitals": lambda doc: 100 * doc["n_capitals"] > 50 * doc["word_chars"],
    "few_letters": lambda doc: 100 * doc["n_non_letters"] > 40 * doc["word_chars"],
    "odd_word_length": lambda doc: ~F.try_divide(
        doc["word_chars"], doc["n_words"]
    ).between(2, 15),
}
SAMPLE_SIZE = 2_000


@dataclass(frozen=True)
class RuleProfile:
    """A rule with its mean time per document, and the share that it rejected of those that reached it."""

    name: str
    rule: Rule
    nanoseconds: float
    rejection_rate: float


@dataclass(frozen=True)
class Cascade:
    """Rules in the order in which they are tried. One cascade can serve any number of similar tables.

    Every row is judged by its whole text alone, so repeated rows fare alike and a null id doesn't matter.
    A null text counts as empty, which has too few words. No other column is read, so none can clash, and an
    empty table gives no rows.
    """

    steps: Sequence[RuleProfile]

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Mapping[str, Rule] = RULES,
        sample_size: int = SAMPLE_SIZE,
    ) -> "Cascade":
        """Order the rules by trying all of them on about ``sample_size`` documents.

        Each is credited only with the documents that the rules before it let through. Ties go to the cheaper
        rule, and without documents the given order stays.
        """
        if not rules:
            raise ValueError("a cascade needs at least one rule")
        names = list(rules)
        outcomes = _profile_rules(docs, list(rules.values()), sample_size).collect()
        tried = max(sum(outcome.documents for outcome in outcomes), 1)
        costs = {
            at: max(sum(outcome.times[at] for outcome in outcomes) / tried, 1.0)
            for at in range(len(names))
        }
        steps = []
        while costs:
            reached = max(sum(outcome.documents for outcome in outcomes), 1)
            rates = {
                at: sum(outcome.documents for outcome in outcomes if outcome.fails[at])
                / reached
                for at in costs
            }
            best = min(costs, key=lambda at: (-rates[at] / costs[at], costs[at]))
            steps.append(
                RuleProfile(
                    names[best], rules[names[best]], costs.pop(best), rates[best]
                )
            )
            outcomes = [outcome for outcome in outcomes if not outcome.fails[best]]
        return cls(steps)

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows that pass every rule, with all their columns as they were."""
        return docs.filter(
            with_text_measures(
                F.col("text").cast("string"), self._first_failure
            ).isNull()
        )

    def judge(self, docs: DataFrame, report: Sequence[str] = ("n_words",)) -> DataFrame:
        """Per row: ``doc_id``, the measures in ``report``, the first ``failed_rule`` or null, and ``kept``.

        Reported measures are computed for every row, and once only: the rules reuse them.
        """

        def verdict(doc: Measures) -> Column:
            return F.struct(
                *[doc[name].alias(name) for name in report],
                self._first_failure(doc).alias("failed_rule"),
            )

        verdicts = with_text_measures(
            F.col("text"), lambda doc: doc.knowing(report, verdict)
        )
        judged = select_id_and_text(docs).select("doc_id", F.inline(F.array(verdicts)))
        return judged.withColumn("kept", F.isnull("failed_rule"))

    def _first_failure(self, doc: Measures) -> Column:
        return F.coalesce(*[F.when(step.rule(doc), step.name) for step in self.steps])


def _profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> DataFrame:
    """Per pattern of ``fails`` in a sample: its number of ``documents``, and each rule's total of ``times``."""
    clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def trial(rule: Rule, doc: Measures) -> Column:
        fails = F.coalesce(rule(doc), F.lit(False))
        return F.struct(
            clock.alias("began"), fails.alias("fails"), clock.alias("ended")
        )

    sample = select_id_and_text(docs).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    trials = with_text_measures(
        F.col("text"), lambda doc: F.array(*[trial(rule, doc) for rule in rules])
    )
    times = [
        F.sum(F.col("trials")[at]["ended"] - F.col("trials")[at]["began"])
        for at in range(len(rules))
    ]
    return (
        sample.select(trials.alias("trials"))
        .groupBy(F.col("trials.fails").alias("fails"))
        .agg(F.count("*").alias("documents"), F.array(*times).alias("times"))
    )
