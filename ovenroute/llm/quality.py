"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ovenroute.llm.frames import WORDS_SQL, let

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for on was with be as by this at are from have not or
    de la le et les des en un du une que est pour qui dans au par sur pas avec
    der die und den von zu das mit sich auf für ist im nicht dem ein eine als
    el y los se del las por con no una su para es al lo
""".split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies within the bounds, or is undefined.

    ``measure`` is SQL over the counts that :func:`judge_documents` returns.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    @property
    def broken_sql(self) -> str:
        bounds = (("<", self.least), (">", self.most))
        tests = [
            f"({self.measure}) {sign} {bound}"
            for sign, bound in bounds
            if bound is not None
        ]
        return " OR ".join(tests) or "false"


# Too short or too repetitive for any use.
BASE_RULES = (
    Rule("word_count", "n_words", least=50),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "try_divide(word_chars, n_words)", least=3, most=12),
    Rule("symbols", "try_divide(n_symbols, n_words)", most=0.1),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", least=0.02),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", most=0.5),
    Rule("bullet_lines", "try_divide(n_bullet_lines, n_lines)", most=0.9),
    Rule("ellipsis_lines", "try_divide(n_ellipsis_lines, n_lines)", most=0.3),
    Rule("short_lines", "try_divide(n_short_lines, n_lines)", most=0.8),
)

# Sorting a text's three-word windows brings equal ones side by side. They are first sorted as
# numbers, a hash above their place, and only those with a neighbour's hash are sorted as text.
_REPEAT_WORDS_SQL = let(
    "size(array_distinct(flatten(transform(repeated.place, p -> array(p, p + 1, p + 2)))))",
    hashed="""sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, p) -> shiftleft(bigint(hash(word, words[p + 1], words[p + 2])), 32) | p
    ))""",
    alike="""filter(hashed, (h, i) ->
        shiftright(h ^ get(hashed, i - 1), 32) = 0 OR shiftright(h ^ get(hashed, i + 1), 32) = 0
    )""",
    windows="""sort_array(transform(
        transform(alike, h -> int(h & 2147483647)),
        p -> struct(concat_ws(' ', words[p], words[p + 1], words[p + 2]) AS gram, p AS place)
    ))""",
    grams="windows.gram",
    repeated="filter(windows, (w, i) -> w.gram = get(grams, i - 1) OR w.gram = get(grams, i + 1))",
)
_LINES_SQL = (
    r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')"
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """For each row: ``doc_id``, its counts, the ``failed_rules``, and ``kept`` if there are none.

    Words lie between ASCII white space, and only lines with a word count. ``n_dup_lines`` equal an
    earlier line, and ``n_repeat_words`` lie in a three-word window that the text has twice. There
    is no shuffle, and the work grows as n log n in a text's length, which has no upper limit.

    A null or empty text counts zero everywhere, and fails the word count. Each row is judged on its
    own, also if it is repeated or has no id. A measure right on a bound passes.
    """
    return documents.selectExpr(
        "doc_id", f"inline(array({_quality_result_sql(rules, stop_words)}))"
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all their columns."""
    return documents.filter(f"{_quality_result_sql(rules, stop_words)}.kept")


def _quality_result_sql(rules: Sequence[Rule], stop_words: Sequence[str]) -> str:
    counts = {
        name: f"CAST({sql} AS BIGINT)" for name, sql in _counts_sql(stop_words).items()
    }
    failures = ", ".join(
        f"IF({rule.broken_sql}, {_quote_sql_string(rule.name)}, NULL)" for rule in rules
    )
    fields = ", ".join(f"'{name}', {name}" for name in (*counts, "failed_rules"))
    return let(
        f"named_struct({fields}, 'kept', size(failed_rules) = 0)",
        words=WORDS_SQL,
        lines=_LINES_SQL,
        **counts,
        failed_rules=f"array_compact(CAST(array({failures}) AS ARRAY<STRING>))",
    )


def _counts_sql(stop_words: Sequence[str]) -> dict[str, str]:
    spellings = {
        cased for word in stop_words for cased in (word, word.title(), word.upper())
    }
    listed = ", ".join(map(_quote_sql_string, sorted(spellings))) or "NULL"
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(coalesce(text, ''), '[#*$%&|<>]')",
        "n_stop_words": f"size(filter(words, word -> word IN ({listed})))",
        "n_repeat_words": _REPEAT_WORDS_SQL,
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": r"size(filter(lines, line -> left(ltrim(line), 2) RLIKE r'^[-*•‣◦]\s'))",
        "n_ellipsis_lines": (
            r"size(filter(lines, line -> right(rtrim(line), 4) RLIKE r'(\.\.\.|…)\s?$'))"
        ),
        "n_short_lines": "size(filter(lines, line -> length(line) < 20))",
    }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
