from fleetmatch.llm.decontamination import find_leaks

ITEM = "Every morning, Anna walks 5 km to the old mill and buys 12 eggs, then Anna walks home past the quiet river"


def test_copies_and_other_values(spark):
    # Made-up questions and documents.
    benchmark = [(1, ITEM), (2, "too short to tell"), (3, None), (None, ITEM), (4, ITEM.replace("5", "7"))]
    docs = [
        (10, f"Some text before. {ITEM}. And more after."),
        (11, f"Intro words here. {ITEM.replace('Anna', 'Boris').replace('12', '3.5').replace('km', 'miles')}"),
        (12, ITEM.replace("Anna walks 5", "Boris walks 5")),
        (13, "Every morning, something else happens near the old mill and nobody buys 12 eggs or walks home"),
        (14, " ".join(ITEM.split()[4:])),
        (15, None),
        (None, ITEM),
        (16, ""),
        (17, "5 6 7 8 9 10 11 12 13 14 15"),
        (10, "another text with the same id"),
    ]
    a = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    b = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.changed) for r in find_leaks(a, b).collect()}
    assert found == {10: (1, False), 11: (1, True), 14: (1, False)}
    assert find_leaks(a.limit(0), b).collect() == [] == find_leaks(a, b.limit(0)).collect()


def test_one_consistent_occurrence_is_enough(spark):
    # Made-up questions whose phrases repeat with other values.
    boxes = "the box holds 3 red balls in the hall and the box holds 5 red balls in the hall so count them all"
    docs = [
        (1, boxes),
        (2, f"{boxes.replace('5', '3')[:70]} and so on. {boxes}"),
        (3, boxes.replace("3", "8").replace("hall and", "hall today and")),
        (4, ITEM.replace("Anna walks 5", "Boris walks 5") + " . " + ITEM),
        (5, ITEM.replace("Anna walks 5", "Boris walks 5")),
        (6, " and ".join([boxes] * 300)),
    ]
    a = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame([(1, boxes), (2, ITEM)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in find_leaks(a, b).collect()}
    assert found == {(1, 1): False, (2, 1): False, (3, 1): True, (4, 2): False, (6, 1): False}


def test_items_of_one_template(spark):
    # Made-up questions that differ in their numbers only.
    text = "a farmer puts {} apples into the old basket and then adds {} pears before the long way home"
    a = spark.createDataFrame([(1, text.format(4, 5)), (2, text.format(3, 3)), (3, text.format(9, 9)), (4, text.format(3, 3) + " " + text.format(4, 5))], "doc_id long, text string")
    b = spark.createDataFrame([(1, text.format(3, 3)), (2, text.format(4, 5)), (3, text.format(4, 5))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in find_leaks(a, b).collect()}
    assert found == {(1, 2): False, (2, 1): False, (3, 1): True, (4, 1): False, (4, 2): False}


def test_names_that_begin_sentences(spark):
    # Made-up question whose only name stands at the start of sentences.
    text = "{0} has {1} apples in a wooden box. {0} eats two of them on the way to school and gives the rest to a friend. How many apples does the friend get?"
    tom = text.format("Tom", 5)
    docs = [
        (1, text.format("Bob", 9)),
        (2, f"\u0130zmir: {tom}"),
        (3, f"as the teacher said {tom}"),
        (4, text.format("Bob", 9).replace("Bob eats", "Eve eats")),
    ]
    a = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame([(1, tom)], "item_id long, text string")
    assert {r.doc_id: r.changed for r in find_leaks(a, b).collect()} == {1: True, 2: False, 3: False}
