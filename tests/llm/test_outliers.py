"""Quality rules against a plain count of the same statistics, and their verdicts."""

from __future__ import annotations

import re
from collections import Counter

from nightledger.llm import outliers

SCHEMA = "doc_id long, text string, lang string, source string, distance2 string"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count_and_odd_rows_have_a_verdict(spark):
    # All texts are made up: ordinary ones of varying words, one full of symbols, and odd ones.
    plain = [" ".join(f"word{(i * 7 + j * j) % 97}" for j in range(60 + i % 9)) + "\nend\nend" for i in range(60)]
    odd = [None, "", " \n\t", "a b c d e " * 40, "é x é\n\né\x0bz", "w%% " + " ".join(f"v{j}%%%" for j in range(80))]
    rows = [(i, text, None if i == 3 else "en", "s", "clash") for i, text in enumerate(plain + odd)]
    got = outliers.quality_rules(spark.createDataFrame(rows + rows[:1], SCHEMA).drop("distance2")).collect()
    assert len(got) == len(rows) + 1
    texts = {row[0]: row[1] for row in rows}
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.doc_id])
    kept = {r.doc_id for r in got if r.kept}
    assert kept == set(range(60))


def test_an_empty_table_gives_an_empty_result(spark):
    assert outliers.quality_rules(spark.createDataFrame([], SCHEMA).drop("distance2")).count() == 0
