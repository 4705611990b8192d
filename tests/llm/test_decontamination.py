"""Benchmark items in documents: verbatim, re-parameterised, and with values that do not fit together."""

from fieldwork.llm.decontamination import contaminated_documents
from tests.llm.frames import documents

ITEM = "If Tom has 5 apples and gives Anna 3 apples then how many apples of the 5 does Tom keep after walking 2 km"


def leaks(spark, texts, items=(ITEM,)):
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in contaminated_documents(documents(spark, texts), bench).collect()}


def test_finds_items_with_other_values_that_fit_together(spark):
    other = ITEM.replace("Tom", "Ben").replace("Anna", "Mia").replace("5", "17").replace("3", "4").replace("2 km", "9 miles")
    unfit = other.replace("the 17", "the 23")
    texts = [
        f"some words before, {ITEM} and after",
        f"so: {ITEM}!",
        f"well, {other}",
        f"well, {unfit}",
        "If Tom has 5 apples and gives Anna some",
        None,
        "",
    ]
    assert leaks(spark, texts) == {(0, 0), (1, 0), (2, 0)}


def test_letter_case_and_outer_punctuation_do_not_matter(spark):
    item = "what is the sum of all odd numbers below the first prime over one hundred"
    assert leaks(spark, [f"so. \"{item.upper()}\"?"], items=(item,)) == {(0, 0)}


def test_punctuation_that_stands_alone_does_not_matter(spark):
    texts = [f"Notes - {ITEM}", f"• one ... two\n- {ITEM} -", ITEM.replace(" then", " - then")]
    assert leaks(spark, texts) == {(0, 0), (1, 0), (2, 0)}
    assert leaks(spark, [ITEM], items=(ITEM.replace(" then", " - then"),)) == {(0, 0)}


def test_numbers_may_coincide_or_part(spark):
    items = [f"on monday we bought {a} apples and {b} pears at the market near our old school" for a, b in ((3, 5), (2, 2))]
    texts = ["so " + items[0].replace("3", "4").replace("5", "4"), "so " + items[1].replace("2 apples", "3 apples").replace("2 pears", "4 pears")]
    assert leaks(spark, texts, items=items[:1]) == {(0, 0), (1, 0)}
    assert leaks(spark, texts, items=items[1:]) == {(0, 0), (1, 0)}


def test_names_do_not_depend_on_what_stands_before(spark):
    sum_, capital = "Tom has 5 apples. Tom gives Anna 3 of them. How many apples does he keep?", "What is the capital of France?"
    texts = [
        sum_.replace("Tom", "Ben"),
        f"Answer this question\n{capital}",
        f"so, {capital.lower()}",
        "Paris is the capital of France.",
        f"tell me {capital.replace('What', 'what')}",
    ]
    assert leaks(spark, texts, items=(sum_, capital)) == {(0, 0), (1, 1), (2, 1), (4, 1)}
    assert leaks(spark, texts, items=(sum_, capital.replace("What", "what"))) == {(0, 0), (1, 1), (2, 1), (4, 1)}


def test_short_empty_and_repeated_rows(spark):
    assert leaks(spark, ["one two", "one two three", None], items=("one two", "", None)) == {(0, 0)}
    assert leaks(spark, []) == set()
    assert leaks(spark, ["x"], items=()) == set()


def test_rows_of_numbers_are_only_found_with_equal_numbers(spark):
    item = "1 2 3 4 5 6 7 8 9 10 11 12"
    texts = [f"table: {item} end", "907 14 62 33 81 5 77 20 41 18 96 50 3 12", "2 3 4 5 6 7 8 9 10 11 12 13", "Rio Oslo Bern Lima Kyiv Doha Rome Baku"]
    # The third text has eleven of the twelve numbers in their order: 7 of 8 windows.
    assert leaks(spark, texts, items=(item, "Ann Bob Cid Dan Eve Fay Guy Hal")) == {(0, 0), (2, 0)}
    mixed = "continue the row 3 6 9 12 15 18 and give the next number"
    assert leaks(spark, [f"so {mixed}", "4 8 12 16 20 24"], items=(mixed,)) == {(0, 0)}
