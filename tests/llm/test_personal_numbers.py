"""How well personal numbers without a fixed form are told from lookalikes.

All names and numbers in these texts are invented for the tests.
"""

from __future__ import annotations

import pytest

from farelens.llm import personal_data

PERSONAL = {
    "local_phone": [
        "Please ring Ada on 743-555-3824 after six.",
        "Phone (743) 555-3824 and ask for the night shift",
        "Her cell is 212.555.0187, she says.",
        "Questions? Call us: 415 555 2671",
        "The plumber (303-555-0142) comes on Monday.",
        "Fax no. 646-555-9032",
    ],
    "identity": [
        "My SSN is 219-09-9999, do not share it.",
        "social security no: 078-05-1120",
        "Applicant Ada Example, 457-55-5462, born in May",
        "Tax ID 123-45-6789",
        "She wrote 301-22-7781 on the form.",
    ],
    "account": [
        "Send the rent to DE89 3704 0044 0532 0130 00 by Friday.",
        "IBAN: GB29NWBK60161331926819",
        "Account BE68 5390 0754 7034, Ada Example",
        "NL91ABNA0417164300 is where the refund goes.",
        "Please transfer it to FR14 2004 1010 0505 0001 3M02 606.",
    ],
}
LOOKALIKES = {
    "local_phone": [
        "Order 743-555-3824 has shipped.",
        "part no. 212.555.0187 is out of stock",
        "The counter read 043 155 2671 at noon.",
        "Invoice number 303-555-0142, due in May",
        "see ticket #646-555-9032",
    ],
    "identity": [
        "Replace item 219-09-9999 with the blue one.",
        "lot 301-22-7781 failed the test",
        "range 000-12-3456 is reserved",
        "Serial no: 457-55-5462",
        "case 123-45-6789 was closed",
    ],
    "account": [
        "Send the rent to DE88 3704 0044 0532 0130 00 by Friday.",
        "Licence key: GB30NWBK60161331926819",
        "AB12 CD34 EF56 GH78 unlocks the game.",
        "model XR20 1000 2000 3000 4000",
    ],
}


@pytest.fixture(scope="module")
def found(spark) -> dict[str, list[tuple[str, int, int]]]:
    texts = [text for group in (PERSONAL, LOOKALIKES) for kind in group.values() for text in kind]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).collect()
    return {texts[row["doc_id"]]: [tuple(span) for span in row["found"]] for row in rows}


@pytest.mark.parametrize("kind", personal_data.LEARNT_KINDS)
def test_numbers_in_sentences_that_were_not_planted(found, kind):
    missed = [text for text in PERSONAL[kind] if kind not in [span[0] for span in found[text]]]
    wrong = [text for text in LOOKALIKES[kind] if found[text]]
    assert (missed, wrong) == ([], [])


def test_each_kind_has_its_own_threshold(spark):
    passages = spark.range(3000).selectExpr("id seed", "named_struct('before', 'and so it', 'after', 'went on.') passage")
    _, selections = personal_data.fit_selector(passages)
    assert set(selections) == set(personal_data.LEARNT_KINDS)
    for selection in selections.values():
        assert selection.threshold < 1 and selection.precision >= 0.98 and selection.recall >= 0.95


def test_threshold_is_the_lowest_that_is_precise_enough():
    counts = [(60000, 99, 100), (50000, 97, 98), (40000, 1, 50), (-1, 3, 3)]
    rows = [dict(zip(("score", "right", "all"), row)) for row in counts]
    assert personal_data._selection(rows, 0.98) == (45000 / 2**16, 196 / 198, 196 / 200)
    assert personal_data._selection(rows[2:], 0.98).threshold > 1


def test_account_remainder(spark):
    accounts = ["GB29 NWBK 6016 1331 9268 19", "GB30NWBK60161331926819", "FR1420041010050500013M02606"]
    table = spark.createDataFrame([(a,) for a in accounts], "a string")
    letters = [(a[4:] + a[:4]) for a in (a.replace(" ", "") for a in accounts)]
    plain = [int("".join(str(int(c, 36)) for c in a)) % 97 for a in letters]
    assert [row[0] for row in table.select(personal_data._remainder_97(table["a"])).collect()] == plain
