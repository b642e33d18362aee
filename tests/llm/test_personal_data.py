"""Which personal data is found, and how its surrogates differ. All of it is made up for these tests."""

from __future__ import annotations

import re

from caudal.llm import surrogates


def replaced(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in sorted(surrogates.replace_entities(docs, "key").collect())]


def test_international_numbers_in_short_groups(spark):
    texts = ["+47 22 12 34 56", "ring +33 6 12 34 56 78 now", "+4 5 is nine"]
    got = replaced(spark, texts)
    for old, new in zip(texts[:2], got):
        assert new != old and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", old)
    assert got[2] == texts[2]


def test_people_of_one_surname_stay_distinct(spark):
    given = [a + b for a in ("Al", "Be", "Co", "Du", "El") for b in ("ba", "do", "ri", "mus", "na", "ka")]
    got = replaced(spark, [f"{title} {name} Petrov" for title in ("Mr", "Ms") for name in given] + ["Mr Petrov", "Mr Alba Petrov"])
    assert len(set(got[:60])) == 60 and got[61] == got[0]
    assert {text.split()[-1] for text in got} == {got[60].split()[-1]} != {"Petrov"}


def test_whole_names_are_replaced(spark):
    names = ["Mr John Fitzgerald Kennedy", "Frau Anna-Maria Schmidt", "Mr McDonald", "Mr O'Brien", "Mr O’Brien", "Herr Dr. Ludwig van der Berg",
             "Mr J. F. Kennedy", "Mr J.F. Kennedy", "Madame d'Arc", "Señora María de la Cruz", "Mr KENNEDY"]
    got = replaced(spark, [f"saw {name}'s house, then left" for name in names])
    for name, text in zip(names, got):
        assert text.startswith("saw " + name.split()[0]) and text.endswith("'s house, then left")
        assert not {w for w in re.findall(r"\w{3,}", name)[1:] if w not in ("van", "der")} & set(re.findall(r"\w+", text))
    surname = [re.search(r"(\w+)'s", text)[1] for text in got]
    assert surname[0] == surname[6] == surname[7] == surname[10] and surname[3] == surname[4]
    assert " van der " in got[5]
    both = replaced(spark, ["Mr Smith and Mrs Jones met Señor García y Señora López"])[0]
    assert re.fullmatch(r"Mr \w+ and Mrs \w+ met Señor \w+ y Señora \w+", both)


def test_every_domain_gets_its_own(spark):
    texts = [f"write to {name}@site-{i}.example.org" for i in range(4_000) for name in ("ann", "bob")]
    got = [text.split()[-1].split("@") for text in replaced(spark, texts)]
    assert [a[1] for a in got[::2]] == [b[1] for b in got[1::2]]
    assert len({domain for _, domain in got}) == 4_000 and len(set(map(tuple, got))) == 8_000


def test_a_domain_of_very_many_parts(spark):
    text = "x@" + "a." * 100_000 + "org"
    new = replaced(spark, [text, text + " and y@b.org"])
    assert new[0] != text and new[1].startswith(new[0] + " and ")
