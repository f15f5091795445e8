"""Tests for column parsing functions. The malformed values are synthetic."""

import random
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from entreposto.functions import contacts, dates, lists, numbers, strings, text
from tests.support import create_df

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def assert_column_results(spark, column_fn, cases, dtype="string"):
    input_df = create_df(spark, f"cell {dtype}", [(cell,) for cell in cases])
    assert dict(input_df.select("cell", column_fn(col("cell"))).collect()) == cases


def elements(cell):
    return transform(lists.parse_list_elements(cell), lists.element_text)


def test_integer_part_accepts_only_plain_decimals(spark):
    valid = {"5": 5, "\xa0+007.9\t": 7, "-0.9": 0, "-3": -3, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "4,5",
        "5d",
        "1e3",
        "NaN",
        "PT1",
        "1.",
        ".5",
        "1 2",
        "٣",
        "",
        None,
        str(2**63),
    ]
    assert_column_results(spark, numbers.integer_part, valid | dict.fromkeys(invalid))


def test_price_rounds_half_to_even_at_full_precision(spark):
    raw_prices = [
        "1.005",
        "1.015",
        "-1.005",
        "1.0050",
        "1.005" + "0" * 50 + "1",
        "1.0049999",
        "7",
    ]
    cases = {
        cell: Decimal(cell).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        for cell in raw_prices
    }
    assert_column_results(
        spark,
        numbers.price,
        cases | dict.fromkeys(["x", "1.2.3", "9" * 17 + ".995", None]),
    )


def test_normalizes_and_validates_nifs_and_emails(spark):
    assert_column_results(
        spark,
        contacts.usable_nif,
        {"0400.0": 400, "0": None, "-1": None, "x": None, None: None},
    )
    assert_column_results(spark, contacts.clean_nif, {"-1": -1, "x": 0, None: 0})
    assert_column_results(
        spark,
        contacts.usable_email,
        {"\xa0ZÉ@X\n": "zé@x", "Sem Email": None, " N/A": None},
    )
    assert_column_results(
        spark, contacts.clean_email, {"Sem Email": "sem email", " N/A": None}
    )


def test_parses_supported_date_formats(spark):
    valid = [
        "2024-3-5",
        "05-03-2024",
        "5/3/2024",
        " 2024-03-05T10:00+09\n",
        "5-3-2024 at ten",
    ]
    invalid = [
        "31-02-2024",
        "5-3/2024",
        "2024/03/05",
        "5-3-24",
        "2024-03-05x",
        "0000-1-1",
        "",
    ]
    cases = dict.fromkeys(valid, date(2024, 3, 5)) | dict.fromkeys([*invalid, None])
    assert_column_results(spark, dates.readable_date, cases)


def test_birth_dates_require_day_first_format(spark):
    invalid = ["2024-04-03", "3/4/2024", " 3-4-2024", "3-4-2024\n", "31-02-2024"]
    assert_column_results(
        spark,
        dates.day_first_date,
        {"3-4-2024": date(2024, 4, 3)} | dict.fromkeys(invalid),
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    ages = {date(2025, 2, 28): 24, date(2025, 3, 1): 25, date(2024, 2, 29): 24}
    ages[date(2000, 1, 1)] = -1
    assert_column_results(
        spark, lambda as_of: dates.age(lit(date(2000, 2, 29)), as_of), ages, "date"
    )


def test_normalizes_headers_to_column_names(spark):
    cases = {" Último Nome ": "ultimo_nome", "N.I.F.": "nif", "Género-X": "genero_x"}
    assert_column_results(spark, strings.column_name, cases)


def test_parses_list_literals(spark):
    valid = {
        " [ 1 , -2.50, None , ] ": ["1", "-2.50", None],
        "['a, [b]', \"d'Ouro\", 'None', '']": ["a, [b]", "d'Ouro", "None", ""],
        r"['\'\\\n']": ["'\\n"],
    }
    malformed = [
        "[1, 2",
        "[1 2]",
        "[,]",
        "[1,,2]",
        "(1)",
        "[[1]]",
        "[a]",
        "['a]",
        "[1] x",
        None,
    ]
    assert_column_results(spark, elements, valid | dict.fromkeys(malformed, []))


def test_parses_large_list_without_truncation(spark):
    values = ["x\\" * 5] * 50_000 + ["y" * 100_000]
    assert_column_results(spark, elements, {str(values): values})


@few_examples
@given(st.lists(st.lists(st.none() | st.text("ab'\"\\, []None")), min_size=50))
def test_list_serialization_round_trip(spark, values):
    assert_column_results(spark, elements, {str(value): value for value in values})


def test_tokenizes_text(spark):
    cases = {
        "Pós-venda 10/10, ÓTIMO!": ["pósvenda", "ótimo"],
        "écra\xa0a_b\n½ 🙂 x٣y": ["ecra", "a_b", "½", "xy"],
        "𝒜🙂𝒜": ["𝒜𝒜"],
        "": [],
        None: [],
    }
    assert_column_results(spark, text.words, cases)


def test_emotion_label_thresholds(spark):
    cases = {
        0.51: "Felicidade, Entusiasmo",
        0.5: "Satisfação",
        0.0: "Neutro",
        -0.5: "Tristeza",
        -0.51: "Raiva, Deceção",
    }
    assert_column_results(spark, text.emotion_label, cases, "double")


def test_most_frequent_breaks_ties_by_first_occurrence(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(12))) for _ in range(200)]
    cases = {
        cell: [word for word, _ in Counter(cell.split()).most_common(3)]
        for cell in texts
    }
    assert_column_results(
        spark, lambda cell: lists.most_frequent(text.words(cell), 3), cases
    )
