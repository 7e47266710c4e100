"""Evaluating an assistant: matching questions, suggesting verified ones, scoring and comparing runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marquee.operators import search as S
from marquee.session import scratch_path

# Scores are compared to six decimals; a bound may fall short by that much.
ROUNDING = 1e-5


def normalize_question(col: Column) -> Column:
    """Lower-case, punctuation dropped, white space collapsed: the exact-match key of a question."""
    cleaned = F.regexp_replace(F.lower(col), r"[^\p{L}\p{N}\s]+", " ")
    return F.trim(F.regexp_replace(cleaned, r"\s+", " "))


@dataclass(frozen=True)
class QuestionMatcher:
    """Finds the closest verified question (highest BM25 score) without scoring all that share a word.

    ``weights`` holds what each word adds to the score of each verified question, and ``texts``
    the same as one map for each question.
    """

    weights: DataFrame
    texts: DataFrame

    @classmethod
    def over(cls, verified: DataFrame, id_col: str, text_col: str) -> QuestionMatcher:
        """Of several rows with one id the smallest text counts."""
        spark = verified.sparkSession
        one = verified.groupBy(F.col(id_col).alias("doc_id")).agg(F.min(text_col).alias("body"))
        index = S.build_search_index(one, "doc_id", "body", [])
        path = scratch_path(spark, "question-words")
        index.scored_postings().select("term", "doc_id", S.bm25_weight(index).alias("weight")).write.parquet(path)
        weights = spark.read.parquet(path)
        entries = F.collect_list(F.struct("term", "weight"))
        return cls(weights, weights.groupBy("doc_id").agg(F.map_from_entries(entries).alias("weights")))

    def _questions(self, asked: DataFrame) -> DataFrame:
        """One row for each distinct ``query``, under its digest: texts are not carried along.

        ``terms`` are its known words, those that can add most first, and ``tops`` what each can add.
        The best verified question for the first word sets the score ``reached``.
        """
        tops = self.weights.groupBy("term").agg(F.max("weight").alias("top"), F.max_by("doc_id", "weight").alias("doc_id"))
        words = asked.select(question_digest(F.col("query")).alias("question"), F.explode(F.array_distinct(S.tokens(F.col("query")))).alias("term"))
        words = words.join(tops, "term").groupBy("question").agg(
            F.sort_array(F.collect_set(F.struct("top", "term", "doc_id")), asc=False).alias("words")
        )
        terms = words.select("question", F.col("words.term").alias("terms"), F.col("words.top").alias("tops"), F.col("words")[0]["doc_id"].alias("doc_id"))
        return terms.join(self.texts, "doc_id").select("question", "terms", "tops", _score(_shared_terms()).alias("reached"))

    def candidates(self, asked: DataFrame) -> DataFrame:
        """Scored pairs (question, doc_id) that hold every closest question, each once.

        A pair is found by the first of the words it shares.  If that word and all later ones cannot
        add up to the score reached, it is no candidate, so common words bring few.
        """
        enough = F.col("reached") - ROUNDING
        words = self._questions(asked).select("*", F.posexplode("terms").alias("place", "term"))
        words = words.withColumn("later", _sum(F.slice("tops", F.col("place") + 2, F.size("tops"))))
        words = words.where(F.col("tops")[F.col("place")] + F.col("later") >= enough).select("question", "terms", "reached", "term", "later")
        pairs = words.join(self.weights, "term").where(F.col("weight") + F.col("later") >= enough).join(self.texts, "doc_id")
        first = pairs.where(_shared_terms()[0] == F.col("term"))
        return first.select("question", "doc_id", "reached", _score(_shared_terms()).alias("score"))

    def closest(self, asked: DataFrame) -> DataFrame:
        """The closest verified question of each distinct ``query``, by its digest: question, doc_id and score, ties to the smaller doc_id."""
        able = self.candidates(asked).where(F.col("score") >= F.col("reached") - ROUNDING)
        return S.top_k(able.select("question", "doc_id", "score"), ["question"], 1).drop("rank")


def question_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _shared_terms() -> Column:
    return F.array_intersect("terms", F.map_keys("weights"))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)


def _score(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + F.element_at("weights", term))


def verified_question_match(questions: DataFrame, verified: DataFrame, q_key: list[str], v_key: str,
                            q_text: str = "text", v_text: str = "text") -> DataFrame:
    """Each incoming question's closest verified question by BM25; null where no word is shared."""
    best = QuestionMatcher.over(verified, v_key, v_text).closest(questions.select(F.col(q_text).alias("query")))
    asked = questions.select(*q_key, question_digest(F.col(q_text)).alias("question"))
    return asked.join(best, "question", "left").select(*q_key, F.col("doc_id").alias(f"matched_{v_key}"), "score")


def suggest_verified(asked: DataFrame, verified: DataFrame, asked_text: str, verified_text: str, min_count: int = 2) -> DataFrame:
    """Questions asked at least ``min_count`` times (normalized exact match) that no verified question covers."""
    a = asked.select(normalize_question(F.col(asked_text)).alias("question"), F.col(asked_text).alias("example"))
    freq = a.where(F.col("question") != "").groupBy("question").agg(
        F.count(F.lit(1)).cast(LongType()).alias("asks"), F.min("example").alias("example")
    )
    known = verified.select(normalize_question(F.col(verified_text)).alias("question")).distinct()
    return freq.where(F.col("asks") >= min_count).join(known, "question", "left_anti").orderBy(F.col("asks").desc(), "question")


def score_answers(runs: DataFrame, truth: DataFrame) -> DataFrame:
    """Rule-based scores of logged runs against ground truth.

    ``runs``: run_id, config, question_id, tool_called, tool_ok, answer_value,
    answer_text, refused.  ``truth``: question_id, expected_tool,
    expected_value, tolerance, forbidden (array of strings), in_scope.
    A run is correct when it refuses an out-of-scope question, or, in scope,
    picks the expected tool, executes it, answers within tolerance and
    mentions nothing forbidden.  Questions without an expected value accept any.
    """
    j = runs.join(truth, "question_id")
    text = F.lower(F.coalesce(F.col("answer_text"), F.lit("")))
    forbidden_hit = F.exists(F.coalesce(F.col("forbidden"), F.array().cast("array<string>")), lambda w: text.contains(F.lower(w)))
    tool_right = F.coalesce(F.col("tool_called") == F.col("expected_tool"), F.lit(False))
    executed = F.coalesce(F.col("tool_ok"), F.lit(False))
    in_tol = F.col("expected_value").isNull() | F.coalesce(
        F.abs(F.col("answer_value") - F.col("expected_value")) <= F.col("tolerance"), F.lit(False)
    )
    refused = F.coalesce(F.col("refused"), F.lit(False))
    correct = F.when(~F.col("in_scope"), refused).otherwise(~refused & tool_right & executed & in_tol & ~forbidden_hit)
    return j.select(
        "run_id",
        "config",
        "question_id",
        F.when(F.col("in_scope"), tool_right).alias("tool_selection_ok"),
        F.when(F.col("in_scope"), executed).alias("tool_execution_ok"),
        F.when(F.col("in_scope"), in_tol).alias("value_in_tolerance"),
        forbidden_hit.alias("forbidden_content"),
        correct.alias("correct"),
        (F.col("in_scope") & ~executed & ~refused).alias("error"),
    )


def compare_runs(scores: DataFrame, baseline: str) -> tuple[DataFrame, DataFrame]:
    """Questions improved or regressed against a baseline configuration, and a summary per configuration."""
    per_q = scores.groupBy("config", "question_id").agg(F.bool_and("correct").alias("correct"))
    base = per_q.where(F.col("config") == baseline).select("question_id", F.col("correct").alias("baseline_correct"))
    # Every configuration answers for every question of the baseline, whether it ran it or not.
    others = per_q.where(F.col("config") != baseline)
    configs = [r["config"] for r in others.select("config").distinct().collect()]
    expected = base.select("question_id", F.explode(F.array(*map(F.lit, configs)).cast("array<string>")).alias("config"))
    others = others.join(expected, ["config", "question_id"], "full")
    changes = others.join(base, "question_id", "left").select(
        "config",
        "question_id",
        F.coalesce("baseline_correct", F.lit(False)).alias("baseline_correct"),
        F.coalesce("correct", F.lit(False)).alias("correct"),
    ).withColumn(
        "change",
        F.when(F.col("correct") & ~F.col("baseline_correct"), F.lit("improved"))
        .when(~F.col("correct") & F.col("baseline_correct"), F.lit("regressed"))
        .otherwise(F.lit("unchanged")),
    ).where(F.col("config").isNotNull())
    summary = scores.groupBy("config").agg(
        F.count(F.lit(1)).cast(LongType()).alias("answers"),
        F.round(F.avg(F.col("correct").cast("double")) * 100, 1).alias("success_rate_pct"),
        F.count_if("error").cast(LongType()).alias("errors"),
    )
    return changes, summary
