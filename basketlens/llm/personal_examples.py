"""A small labelled table for the tagger of personal data.

All persons, addresses and numbers are made up. Each line is a sentence with its personal data in marks,
``[kind|text]``. Sentences come from the patterns below, filled with invented values of many shapes. The
patterns without marks hold capital letters, dates and numbers that are not personal.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

KINDS = ("name", "address", "number", "birth")
SCHEMA = "text string, spans array<struct<start: bigint, end: bigint, kind: string>>"

PERSONAL = """
Name: NAME
Full name: NAME, age NUM
My name is NAME and I come from CAP.
His name is NAME, born BIRTH.
NAME lives at ADDRESS.
Please contact Mrs. NAME on NUMBER.
Dear NAME,\\nthank you for your letter.
Mr. NAME wrote to us on DATE.
Mrs. NAME called about order NUM.
Dr. NAME will see you at NUM:30.
Kind regards,\\nNAME
Patient: NAME, born BIRTH
Contact person: NAME, phone NUMBER
Contact: NAME (CAP office)
signed by NAME in CAP
The customer, Mr NAME, has paid.
Herr NAME hat angerufen.
Frau NAME wohnt in der ADDRESS.
Monsieur NAME habite ADDRESS.
Señora NAME vive en ADDRESS.
I spoke with Ms. NAME yesterday
employee: NAME; address: ADDRESS
Address: ADDRESS
Ship to ADDRESS, please.
She lives at ADDRESS with her family.
He moved to ADDRESS in YEAR.
Adresse: ADDRESS
Dirección: ADDRESS
home address ADDRESS
passport no. NUMBER
Passport number: NUMBER, valid until DATE
IBAN: NUMBER
My bank account is NUMBER at CAP bank.
account number NUMBER
SSN NUMBER
My SSN is NUMBER
social security number: NUMBER
tax id NUMBER
driver's licence NUMBER
ID card NUMBER
phone: NUMBER
Tel. NUMBER
telephone NUMBER or fax NUMBER
mobile NUMBER
You can call me on NUMBER after work.
Telefon NUMBER
téléphone : NUMBER
teléfono NUMBER
born on BIRTH in CAP
Date of birth: BIRTH
DOB BIRTH
birthday BIRTH
geboren am BIRTH
née le BIRTH
nacido el BIRTH
""".strip().splitlines()
OTHER = """
The meeting is on DATE at NUM:15.
Order NUM was shipped on DATE.
In YEAR the CAP CAP opened in CAP.
Version NUM.NUM.1 of CAP is out.
See page NUM of chapter NUM.
Price: $1,NUM.50 per unit
It costs NUM dollars, or NUM with tax.
CAP CAP sells shoes and hats in CAP.
Invoice NUM, dated DATE, is due.
Product name: CAP NUM
The name of the game is CAP.
Call the CAP office about this.
The road to CAP is NUM km long.
token = "HEX"
commit HEX fixed it
NUMNUMNUM items were sold in YEAR.
| CAP | CAP | NUMNUMNUMNUM | word |
PROSE
PROSE
PROSE
PROSE
PROSE
PROSE
LOUD
LIST
AGAIN
AGAIN
""".strip().splitlines()
_FIRST = "Anna Ben Carla David Elena Farid Greta Hugo Ines Jonas Karin Liam Maria Noah Olga Pablo Rosa Samir Tomas Yuki".split()
_SYLLABLES = [a + b + c for a in "bcdfghjklmnprstvwz" for b in "aeiou" for c in ("", "", "n", "r", "s", "l", "th")]
_COMMON = "a the of and to in on by from with is at for was der die das und von le la les de et du el los y que en".split()
_STREETS = ["N CAP Street", "N CAP Road", "CAPstraße N", "CAPweg N", "N rue CAP", "Calle CAP N", "N CAP Avenue, CAP Z", "CAPstrasse N, Z CAP", "N CAP Lane"]
_NUMBERS = ["0DD DDDDDDD", "(DDD) DDD-DDDD", "DDD-DDD-DDDD", "0DDDD/DDDDDD", "DDD-DD-DDDD", "LDDDDDDDD", "LLDDDDDDD", "LLDD DDDD DDDD DDDD DDDD DD", "DDDDDDDDDD", "0D DD DD DD DD"]
_DATES = ["D/D/YYYY", "DD.DD.YYYY", "YYYY-DD-DD", "D MONTH YYYY", "MONTH D, YYYY"]
_MONTHS = "January March May July October Mai Juni mars mayo".split()


def marked_lines(per_pattern: int = 12, seed: int = 1) -> list[str]:
    """The sentences with their marks; the same for the same arguments."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
    digit = lambda m: str(rng.randint(1, 9))
    year = lambda: str(rng.randint(1930, 2030))

    def number() -> str:
        return re.sub("D", digit, re.sub("L", lambda m: rng.choice("ABCEFGHKMNPRSTUVWXYZ"), rng.choice(_NUMBERS)))

    def date() -> str:
        pattern = rng.choice(_DATES).replace("YYYY", year())
        return re.sub("D", digit, pattern).replace("MONTH", rng.choice(_MONTHS))

    def street() -> str:
        pattern = re.sub("CAP", lambda m: word().title(), rng.choice(_STREETS))
        return re.sub(r"\bZ\b", str(rng.randint(10_000, 99_999)), re.sub(r"\bN\b", str(rng.randint(1, 240)), pattern))

    def name() -> str:
        last = word().title() + ("-" + word().title() if rng.random() < 0.1 else "")
        first = rng.choice(_FIRST) if rng.random() < 0.5 else word().title()
        return rng.choice([f"{first} {last}", f"{first} {last}", last, f"{first} van {last}", f"{first} {rng.choice('ABCDEFG')}. {last}"])

    def prose() -> str:
        own = [rng.choice(_COMMON) if rng.random() < 0.4 else word() for _ in range(rng.randint(8, 40))]
        marks = rng.choices(["", "", "", "", "", "", ",", ".", ".\n"], k=len(own))
        return " ".join(w.title() if k == 0 or "." in marks[k - 1] else w for k, w in enumerate(w + m for w, m in zip(own, marks))).replace("\n ", "\n")

    filled = {
        "NAME": lambda: f"[name|{name()}]", "ADDRESS": lambda: f"[address|{street()}]", "BIRTH": lambda: f"[birth|{date()}]",
        "NUMBER": lambda: f"[number|{number()}]", "DATE": date, "YEAR": year, "CAP": lambda: word().title(),
        "NUM": lambda: str(rng.randint(1, 9999)), "HEX": lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(8, 40))),
        "PROSE": prose, "LOUD": lambda: prose().upper(), "LIST": lambda: " ".join(word().title() for _ in range(rng.randint(3, 20))),
        "AGAIN": lambda: " ".join([word().title() + rng.choice(["", "", ".", ","])] * rng.randint(3, 20)),
    }
    slot = re.compile("|".join(sorted(filled, key=len, reverse=True)))
    around = lambda: prose() if rng.random() < 0.5 else ""
    lines = [slot.sub(lambda m: filled[m[0]](), pattern.replace("\\n", "\n")) for pattern in [*PERSONAL, *OTHER] for _ in range(per_pattern)]
    return [" ".join(filter(None, [around(), line, around()])) for line in lines]


def unmarked(line: str) -> tuple[str, list[tuple[int, int, str]]]:
    """A marked sentence as its text and the (start, end, kind) of its marks."""
    text, spans = "", []
    for before, kind, inner in re.findall(r"(.*?)(?:\[([a-z]+)\|(.*?)\]|\Z)", line, re.DOTALL):
        text += before
        if kind:
            spans.append((len(text), len(text) + len(inner), kind))
            text += inner
    return text, spans


def labelled_table(spark: SparkSession) -> DataFrame:
    """(text, spans): the labelled sentences as a table."""
    return spark.createDataFrame([unmarked(line) for line in marked_lines()], SCHEMA)
