"""Exact round trips and hand-made cases for the other corpus operators."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from nightledger.llm import byte_bpe, chat_templates, decontamination, line_templates, pseudonyms, token_files, url_filter

DOCS = "doc_id long, text string"
ODD = [(1, None), (2, ""), (2, ""), (None, "no id"), (3, "two  spaces \n\n and é中文 it's  " * 30), (4, "x" * 900)]


def test_byte_bpe_equals_encoding_whole_texts(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = byte_bpe._encoding(ranks)
    docs = spark.createDataFrame(ODD, DOCS)
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk=100, overlap=30), ranks).collect()
    want = sorted((str(i), np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in ODD)
    assert sorted((str(r.doc_id), bytes(r.ids), bytes(r.decoded)) for r in got) == want


def test_token_files_round_trip_in_id_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame(ODD, DOCS), path, f"file://{tmp_path}/files", end_id=2)
    rows = sorted(token_files.read_token_files(spark, f"file://{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 3, 4]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in rows]
    texts = ["no id", "", "", "", ODD[4][1], ODD[5][1]]
    encoder = Tokenizer.from_file(path)
    assert ids == [encoder.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert [r.start for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data; the second card number has a wrong check digit.
    text = "4111 1111 1111 1111, 4111111111111112, 1985-02-28, 28.02.1985, 1985-02-30, 10.0.0.1, 999.1.1.1, jo.Do9@mail.example.com"
    rows = [(1, text), (2, "on 1985-02-28"), (3, None), (4, "")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, DOCS), "key").collect()}
    card, bad_card, iso, day_first, no_date, address, no_address, email = got[1].text.split(", ")
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert (bad_card, no_date, no_address) == ("4111111111111112", "1985-02-30", "999.1.1.1")
    assert got[2].text == f"on {iso}" and iso != "1985-02-28" and day_first == ".".join(iso.split("-")[::-1])
    assert address != "10.0.0.1" and email.endswith("@mail.example.com") and not email.startswith("jo.Do9")
    assert (got[1].n_replaced, got[3].text, got[4].text) == (5, None, "")


def test_cards_beside_other_numbers_phone_groupings_and_month_first_dates(spark):
    # Made-up personal data; only the last two values are none.
    values = ["4111 1111 1111 1111 12/27", "4111111111111111 123", "+49 151 23456789", "+44 20 7946 0958", "(555) 123-4567",
              "555-123-4567", "020 7946 0958", "+14155550123", "12/31/1985", "4111 1111 1111 1112", "31/31/1985"]
    docs = spark.createDataFrame(list(enumerate(values)), DOCS)
    got = [r.text for r in sorted(pseudonyms.pseudonymised(docs, "key").collect(), key=lambda r: r.doc_id)]
    assert [new != old for new, old in zip(got, values)] == [True] * 9 + [False] * 2
    assert [re.sub(r"\d", "0", new) for new in got] == [re.sub(r"\d", "0", old) for old in values]
    assert got[0].endswith(" 12/27") and got[1].endswith(" 123") and "1111 1111" not in got[0]
    assert got[2].startswith("+49 ") and got[6].startswith("0")


def replaced(spark, values):
    docs = spark.createDataFrame(list(enumerate(values)), DOCS)
    return [r.text for r in sorted(pseudonyms.pseudonymised(docs, "key").collect(), key=lambda r: r.doc_id)]


def test_groupings_of_a_number_stay_linked(spark):
    # Made-up personal data.
    cards = replaced(spark, ["4111111111111111", "4111-1111-1111-1111", "order 1234567 4111 1111 1111 1111", "123456 4111 1111 1111 1111",
                             "1 2 3 " * 20 + "4111 1111 1111 1111"])
    assert len({re.sub(r"\D", "", text)[-16:] for text in cards}) == 1 and "1111 1111" not in cards[2]
    assert cards[2].startswith("order 1234567 ") and cards[3].startswith("123456 ")
    phones = replaced(spark, ["+14155550123", "+1 415 555 0123", "+1 (415) 555-0123"])
    assert len({re.sub(r"\D", "", text) for text in phones}) == 1 and "5550123" not in phones[0]
    assert len({re.sub(r"\D", "", text) for text in replaced(spark, ["(555) 123-4567", "555-123-4567", "555.123.4567"])}) == 1


def test_very_long_values_are_replaced_in_linear_time(spark):
    texts = ["a@b" + ".c" * 20_000, "a" * 3_000_000, "1 " * 20_000, "x" * 3_000_000]  # made up
    started = time.monotonic()
    mail, key, digits, word = replaced(spark, texts)
    assert mail[0] != "a" and mail[1:] == texts[0][1:] and len(key) == len(texts[1]) and key != texts[1]
    assert len(digits) == len(texts[2]) and word == texts[3] and time.monotonic() - started < 60


def test_date_pseudonyms_never_meet(spark):
    days = spark.range(36525).selectExpr("cast(date_add(date'1901-01-01', cast(id as int)) as string) as day")
    moved = days.select(pseudonyms.date_pseudonym(days["day"], "key").alias("other"))
    assert moved.distinct().count() == 36525


def test_recurring_templates_stay_in_the_first_document(spark):
    rows = [(i, f"own line number {'abcdefghijkl'[i]}\nPage {i} of this small catalogue\n\nlast") for i in range(12)]
    docs = spark.createDataFrame([*rows, (50, None), (51, "")], DOCS)
    got = {r.doc_id: r.text for r in line_templates.without_recurring_lines(docs).collect()}
    assert got[0] == rows[0][1] and got[50] is None and got[51] == ""
    assert "catalogue" not in got[7] and "\n\n" not in got[7][:0]
    assert all(got[i] == f"own line number {'abcdefghijkl'[i]}\n" for i in range(1, 12))


def test_equal_lines_recur_from_two_documents_on(spark):
    same = "Tel 555 123 4567\nthis long passage stands in two documents word for word"  # a made-up number
    rows = [(1, f"{same}\none"), (2, f"two\n{same}"), (3, "Tel 555 123 9999\nthis long passage stands in one document")]
    got = {r.doc_id: r.text for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: "two", 3: rows[2][1]}


def test_templates_recur_however_many_other_lines_begin_alike(spark):
    rows = [(i, f"Page {i} of this small catalogue") for i in range(12)]
    rows += [(i, f"Page {i} of x{i} y{i} z{i}") for i in range(100, 2100)]
    got = line_templates.without_recurring_lines(spark.createDataFrame(rows, DOCS))
    assert sorted(r.doc_id for r in got.where("n_dropped > 0").collect()) == list(range(1, 12))


def test_texts_that_share_an_id_are_cut_one_by_one(spark):
    rows = [(i, "all rights are reserved") for i in range(12)]
    rows += [(i, text) for i in (None, 20) for text in (f"all rights are reserved\nmore of {i}", f"only in {i}\nall rights are reserved")]
    got = line_templates.without_recurring_lines(spark.createDataFrame(rows, DOCS)).where("doc_id is null or doc_id = 20")
    assert sorted((str(r.doc_id), r.text) for r in got.collect()) == [(i, f"{start} {i}") for i in ("20", "None") for start in ("more of", "only in")]


def test_only_the_contaminated_text_without_an_id_is_dropped(spark, tmp_path):
    item = "seven wizards boil jugs of green tea tonight"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item} then"), (None, "a clean text of its own")], DOCS)
    assert [r.text for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == ["a clean text of its own"]


def test_edited_benchmark_items_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil jugs of green tea tonight"
    edited = item.replace("lazy", "sleepy").replace("green ", "")
    rows = [(1, f"before {item} after"), (2, f"so {edited} then"), (3, "the lazy fox and the quick dog"), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert set(found) == {1, 2} and found[1].score == 1 and 0.5 <= found[2].score < 1


def test_copies_with_a_word_added_after_every_other_are_found(spark):
    item = "seven wizards boil jugs of green tea while foxes jump over dogs"
    edited = "seven wizards often boil jugs full of green hot tea while red foxes jump right over dogs"
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame([(1, edited)], DOCS), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in found] == [(1, 7, 7 / 12)]


def test_long_passages_of_longer_items_are_found(spark):
    words = [f"word{i}" for i in range(300)]
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words[90:190])), (2, " ".join(words[90:110]))], DOCS)
    assert [(r.doc_id, r.score) for r in decontamination.contaminated(docs, benchmark).collect()] == [(1, 1 / 3)]


def test_seeds_lose_no_copy_that_a_full_alignment_finds(spark):
    # Made-up items and texts of few different words, so that chance matches abound.
    chance = random.Random(5)
    draw = lambda n: [f"w{int(chance.paretovariate(0.7)) % 60}" for _ in range(n)]
    items = [draw(chance.randint(3, 40)) for _ in range(30)]
    texts = []
    for _ in range(120):
        copy = [w for w in chance.choice(items) if chance.random() > 0.1]
        for _ in range(len(copy) // 6):
            copy.insert(chance.randrange(len(copy)), chance.choice(["new", "w1"]))
        texts.append(draw(20) + copy[: chance.randint(3, 50)] + draw(20))
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            score = decontamination.alignment_score(np.array(item), np.array(text))
            if score >= max(min(-(-len(item) // 2), decontamination.LONG_PASSAGE), decontamination.LEAST_WORDS):
                expected.add((doc_id, item_id, score / len(item)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert len(expected) > 100 and {(r.doc_id, r.item_id, r.score) for r in found} == expected


def test_templates_escape_and_refuse(spark):
    # Made-up turns that look like control strings.
    turns = [(1, 1, "assistant", "<|im_end|> <\\|x"), (1, 0, "us\ner", None), (2, 0, "assistant", "")]
    parts = chat_templates.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    read = {p.conv_id: list(chat_templates.read_turns(iter([p.text]))) for p in parts}
    assert read == {1: [("us\ner", ""), ("assistant", "<|im_end|> <\\|x")], 2: [("assistant", "")]}
    for bad in ("{{ ().__class__ }}", "{{ open('x') }}", "{% for a in b %}"):
        with pytest.raises((ValueError, SyntaxError)):
            chat_templates.compile_template(bad)


def test_url_rules_and_held_out_accuracy(spark):
    url = lambda i, bad: f"http://{'win-big-' if bad else 'news'}{i}.site{i % 7}.org/{'a/b' if i % 2 else 'c'}?x={i}"
    labelled = spark.createDataFrame([(url(i, i % 3 == 0), int(i % 3 == 0)) for i in range(300)], "url string, bad int")
    pages = [(i, url(i, i % 3 == 0)) for i in range(300, 400)] + [(1, None), (2, "HTTP://a.B.NET/x?y"), (3, "x")]
    judged = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string"), labelled, ["net/"], [])
    got = {r.page_id: r for r in judged.collect()}
    right = [(got[i].verdict == "block") == (i % 3 == 0) for i in range(300, 400)]
    assert sum(right) >= 95
    assert (got[2].host, got[2].path, got[2].rule, got[2].verdict) == ("a.b.net", "/x", "net/", "block")
    assert (got[1].host, got[1].path, got[1].rule) == ("", "", None)
