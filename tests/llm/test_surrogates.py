"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import re

import pytest

from martwright.llm.personal_data import GIVEN_NAMES
from martwright.llm.surrogates import pseudonymized_documents, replace_personal_data
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import get_executed_plan, collect_rows

TEXTS = {
    "person": "Maria Silva wrote. Later Ms. Silva, or SILVA, met John Silva and Maria.",
    "cyrillic": "Ольга Петрова и Иван Петров",
    "phone": "+1 (212) 555-0147 is 212.555.0147 but not 212-555-0148",
    "email": "Jo.Doe7@mail.test, jo.doe7@MAIL.test; al@mail.test 张伟@mail.test",
    "numbers": "4111 1111 1111 1111, 4111111111111111, 4111111111111112, 078-05-1120 at 192.0.2.17.",
    "again": "😀 192.0.2.17!! Dr. Silva",
    "clean": "Version 1.2.3.4.5 of the Public License, 2024-01-05, costs 12345 @ most. Silva is a forest.",
}


def pseudonymize_texts(spark, texts, key="test key"):
    return [
        text
        for _, text in collect_rows(
            replace_personal_data(make_documents(spark, texts), key), "doc_id", "text"
        )
    ]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def new(spark):
    return dict(
        zip(TEXTS, pseudonymize_texts(spark, list(TEXTS.values())), strict=True)
    )


def test_names_preserve_gender_script_and_coreference(new):
    pattern = (
        r"(\w+) ([A-Z][a-z]{4}) wrote. Later Ms. \2, or (\w+), met (\w+) \2 and \1."
    )
    female_name, surname, uppercase_surname, male_name = re.fullmatch(
        pattern, new["person"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"].split()
        and male_name in GIVEN_NAMES["Latin", "male"].split()
    )
    assert uppercase_surname == surname.upper() and new["again"].endswith(surname)
    assert not re.search("Maria|John|Silva", new["person"])
    female_name, male_name = re.fullmatch(
        r"(\w+) [А-Я][а-я]{3}ова и (\w+) [А-Я][а-я]{3}ов", new["cyrillic"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"].split()
        and male_name in GIVEN_NAMES["Cyrillic", "male"].split()
    )
    assert not re.search("Ольга|Иван|Петров", new["cyrillic"])


@pytest.mark.parametrize("name", ["phone", "email", "numbers"])
def test_surrogates_preserve_format(new, name):
    assert shape(new[name]) == shape(TEXTS[name])
    assert not re.search("0147|0148|(?i:doe7)|张伟|1111|1120|192.0.2.17", new[name])


def test_surrogates_are_consistent_across_formats_and_documents(new):
    phones = [
        re.sub(r"\D", "", phone) for phone in re.split(" is | but not ", new["phone"])
    ]
    assert phones[0] == "1" + phones[1] and phones[1] != phones[2]
    emails = re.split("[,;]? ", new["email"].lower())
    assert (
        emails[0] == emails[1] != emails[2]
        and len({email.partition("@")[2] for email in emails}) == 1
    )
    cards = new["numbers"].replace(" ", "").split(",")[:3]
    assert (
        cards[0] == cards[1]
        and cards[0][0] == "4"
        and list(map(passes_luhn, cards)) == [True, True, False]
    )
    assert new["numbers"].split()[-1].rstrip(".") == new["again"].split()[1].rstrip("!")


def test_text_without_pii_is_unchanged(new):
    assert new["clean"] == TEXTS["clean"]


def test_surrogates_depend_on_key_not_row_order(spark, new, as_if_large):
    assert (
        pseudonymize_texts(spark, list(TEXTS.values())[::-1])
        == list(new.values())[::-1]
    )
    assert pseudonymize_texts(spark, [TEXTS["phone"]], "another key") != [new["phone"]]


def test_surrogates_are_unique_and_differ_from_originals_when_value_space_is_exhausted(
    spark,
):
    originals = [f"{letter}{digit}@x.test" for letter in "aeiou" for digit in range(8)]
    (text,) = pseudonymize_texts(spark, [" ".join(originals)])
    assert len(set(text.split()) - set(originals)) == len(originals)


def test_edge_case_rows_are_unchanged_and_pii_at_end_of_long_text_is_replaced(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, *[(None, "ba " * 200_000 + "jo@mail.test")] * 2]
    )
    result_df = replace_personal_data(docs, "test key")
    assert result_df.columns == docs.columns
    unchanged_df = result_df.where("n_replaced = 0").drop("n_replaced")
    assert collect_rows(unchanged_df) == collect_rows(
        make_documents(spark, EDGE_CASE_ROWS), *unchanged_df.columns
    )
    first, second = collect_rows(result_df.where("n_replaced = 1"), "text")
    assert first == second and len(first[0]) == 600_012 and "jo@" not in first[0]
    assert pseudonymize_texts(spark, []) == []


def test_query_replaces_all_pii_without_python_udfs(spark, data_root):
    def extract_pii(df):
        pattern = r"\S+@[\w.]+|\d+\.\d+\.\d+\.\d+|\d{16}|\(\d{3}\) \d{3}-\d{4}"
        return {
            value
            for (text,) in collect_rows(df, "text")
            for value in re.findall(pattern, text)
        }

    result_df = pseudonymized_documents(spark, f"{data_root}/sf0.01")
    originals = extract_pii(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    surrogates = extract_pii(result_df)
    assert len(originals) == len(surrogates) > 20 and not originals & surrogates
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
