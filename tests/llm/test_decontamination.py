"""Benchmark questions in documents; all texts are made up for the tests."""

from carbonstar.llm.decontamination import find_leaks

QUESTION = (
    "A farmer near the old river keeps 12 goats and sells their milk every morning at the market while his neighbour Tom "
    "looks after the younger animals and writes down how much each of them has eaten before the sun goes down again"
)


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    return {(r["doc_id"], r["item_id"]): r["same_values"] for r in found}


def test_a_word_more_or_less_hides_no_question(spark):
    words = QUESTION.split()
    texts = ["Before it. " + " ".join([*words[:i], "really", *words[i:]]) for i in range(1, len(words))]
    texts += [" ".join(words[:i] + words[i + 1 :]) for i in range(len(words))]
    assert {d for d, _ in leaks(spark, texts, [(1, QUESTION)])} == set(range(len(texts)))
    assert leaks(spark, [QUESTION.replace("Tom", "Anna Miller"), QUESTION], [(1, QUESTION)]) == {(0, 1): False, (1, 1): True}


def test_items_that_differ_in_numbers_are_told_apart(spark):
    text = "Someone puts {} apples and {} pears into the basket, how many pieces of fruit are in there now?"
    items = [(1, text.format(5, 5)), (2, text.format(7, 3)), (3, text.format(8, 4)), (4, text.format(7, 3))]
    texts = [text.format(7, 3), text.format(8, 4), text.format(9, 9), text.format(6, 2), f"{text.format(5, 5)} {text.format(8, 4)}"]
    assert leaks(spark, texts, items) == {(0, 2): True, (1, 3): True, (2, 1): False, (3, 2): False, (4, 1): True, (4, 3): True}


def test_short_items_and_lists_are_found_word_for_word(spark):
    items = [(1, "Who wrote Faust?"), (2, "Add 3 4 5 6 7 8 9 10 11 12."), (3, "Which river flows through the city of Ulm?"), (4, "?"), (5, None)]
    texts = ["He asked: who wrote Faust? Nobody.", "Who wrote it?", "Now add 3 4 5 6 7 8 9 10 11 12", "Add 3 4 5 6 7 8 9 10 11 13.", "Question Which river flows through the city of Ulm", "?", None]
    assert leaks(spark, texts, items) == {(0, 1): True, (2, 2): True, (4, 3): True}
