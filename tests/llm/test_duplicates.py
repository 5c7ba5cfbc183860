"""Near-duplicates, repeated lines and benchmark leaks against brute force."""

from __future__ import annotations

import random
import re

from cograph.llm.components import connected_components
from cograph.llm.decontamination import find_questions
from cograph.llm.line_dedup import remove_repeated_lines
from cograph.llm.near_duplicates import near_duplicate_groups


def words(rng, count):
    return [f"w{rng.randint(0, 5000)}" for _ in range(count)]


def brute_groups(texts, percent):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(documents):
    rng = random.Random(3)
    rows = [(100, None), (101, ""), (102, "Two words"), (103, "two  WORDS"), (104, " \n")]
    for g in range(4):
        base = words(rng, 300)
        for i in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 9)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            rows.append((g * 12 + i, " ".join(copy)))
    # Thirty texts that were changed in different places: all somewhat alike.
    base = words(rng, 300)
    for i in range(30):
        copy = list(base)
        for k in rng.sample(range(300), rng.randint(2, 12)):
            copy[k] = f"own{i}-{k}"
        rows.append((200 + i, " ".join(copy)))
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(*rows)).collect()}
    assert got == brute_groups(rows, 85)


def test_groups_of_repeated_rows_and_none(documents):
    docs = documents((2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"))
    assert sorted((r.id, r.component_id) for r in near_duplicate_groups(docs).collect()) == [(1, 1), (2, 1), (2, 1)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


PASSAGE = "A first line that many pages share\nand a second one that follows it\nand at last the third of them\n"


def test_later_passages_go(documents):
    docs = documents(
        (1, "Own start of one\n" + PASSAGE + "own end"), (2, "Other start\n" + PASSAGE + "other end"), (3, PASSAGE),
        (4, None), (5, ""), (6, "short\nlines\nonly"), (7, "short\nlines\nonly"), (8, "Joined start. " + PASSAGE + PASSAGE + "tail"))
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == {1: "Own start of one\n" + PASSAGE + "own end", 2: "Other start\nother end", 3: "", 4: None, 5: "",
                   6: "short\nlines\nonly", 7: "short\nlines\nonly", 8: "Joined start. tail"}
    assert remove_repeated_lines(docs).columns == docs.columns
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_long_passages_of_short_lines_go(documents):
    names = " | ".join(f"item{i}" for i in range(60)) + " | "
    docs = documents((1, "Start of one. " + names + "end of one"), (2, "Start of two. " + names + "end of two"))
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {
        1: "Start of one. " + names + "end of one", 2: "Start of two. end of two"}


def test_passages_with_line_breaks_after_other_marks_go(documents):
    sentences = ["The first sentence of a shared passage.", "The second one comes after it.", "The third ends the passage."]
    docs = documents((1, "\n".join(sentences) + "\nown end"), (2, " ".join(sentences) + " other end"))
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}[2] == "other end"


def test_clauses_inside_a_sentence_stay(documents):
    clauses = "as always, with very great care and much love, in our own big and sunny kitchen, "
    sentences = "It was a very long day for everyone. Nobody had slept at all, or so they said. "
    docs = documents((1, "We made it, " + clauses + "last year."), (2, "They failed it, " + clauses + "this year."),
                     (3, "One, two. " + sentences + "But then, of course, it rained."), (4, "Three. " + sentences + "But then, of course, we left."))
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got[2] == "They failed it, " + clauses + "this year."
    assert got[4] == "Three. But then, of course, we left."


def test_dedup_beside_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, PASSAGE, 7, 8), (2, PASSAGE, 7, 8)], "doc_id long, text string, _runs int, _doc int")
    assert sorted(map(tuple, remove_repeated_lines(docs).collect())) == [(1, PASSAGE, 7, 8), (2, "", 7, 8)]


QUESTION = "If Anna has 12 apples and gives 5 kg of them to Ben then how many apples does Anna still have in the basket today?"


def test_questions_with_other_values(spark, documents):
    asked = spark.createDataFrame([(1, QUESTION), (2, "Too short"), (3, None), (1, QUESTION)], "item_id long, text string")
    docs = documents(
        (1, "Before it. " + QUESTION + " After"), (2, QUESTION.replace("Anna", "Maria").replace("12", "30").replace("kg", "miles")),
        (3, QUESTION.replace("does Anna", "does Lucy")), (4, None), (5, ""), (6, "if nothing here is like it " * 5))
    got = {(r.doc, r.item): r.changed for r in find_questions(docs, asked).collect()}
    assert got == {(1, 1): False, (2, 1): True}
    assert find_questions(docs, asked.limit(0)).count() == find_questions(docs.limit(0), asked).count() == 0


def test_own_text_after_part_of_a_question(spark, documents):
    asked = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    docs = documents((1, QUESTION.split(" does Anna")[0] + " will Lucy bring along when she comes to see us"))
    assert [(r.doc, r.changed) for r in find_questions(docs, asked).collect()] == [(1, False)]


def test_questions_with_values_of_more_words(spark, documents):
    asked = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    docs = documents(
        (1, QUESTION.replace("Ben", "Mary Ann")), (2, QUESTION.replace("12", "1,200").replace("5", "2.5")),
        (3, QUESTION.replace("how many", "how very many")), (4, "Example " + QUESTION), (5, "Many Names " * 50_000))
    assert {r.doc: r.changed for r in find_questions(docs, asked).collect()} == {1: True, 2: True, 3: False, 4: False}
