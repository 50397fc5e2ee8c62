"""Labelled lines for the tagger of secrets: assigned keys of many names and shapes, and what only looks like them.

All names, keys and passwords are made up. A line holds its secrets in marks, ``[secret|value]``. The lines come
from the patterns below, in which capital words stand for invented values.
"""

from __future__ import annotations

import random
import re
import string

from basketlens.llm.personal_examples import unmarked

SECRET = """
NAME = "VALUE"
NAME = 'VALUE'
NAME: VALUE
NAME=VALUE
"NAME": "VALUE",
export NAME=VALUE
set NAME VALUE
--NAME VALUE
<NAME>VALUE</NAME>
const NAME = "VALUE";
NAME := "VALUE"
config["NAME"] = "VALUE"
Authorization: Bearer VALUE
curl -H "X-NAME: VALUE" https://WORD.example/WORD
https://WORD:VALUE@WORD.example/WORD
https://WORD.example/WORD?NAME=VALUE
the NAME is VALUE
use PREFIXED to log in
PREFIXED
remote: PREFIXED
""".strip().splitlines()
OTHER = """
commit SHORTHEX fixed WORD
WORD = "SHORTHEX"
order NUM-NUM was sent
order number: LETTERSNUM
invoice = "LETTERS-NUM-NUM"
https://WORD.example/WORD/NUM/WORD-WORD-NUM.html
https://www.WORD.example/watch?v=MIXED
src/WORD/CamelWord.java:NUM
import CamelWord from "WORD/CamelWord"
CamelWord camelWord = new CamelWord(NUM);
WORD = "WORD"
WORD: WORD
WORD=WORD
WORD = "CamelWord"
version = "NUM.NUM.1"
WORD_WORD = NUM
color: #SHORTHEX;
id: UUID
request UUID took NUMms
NAME = ""
NAME: SHORT
NAME=SHORT
NAME = os.environ["CAPITALS"]
NAME = get_WORD("WORD")
the NAME is WORD here
enter your NAME: WORD
call +1 555 NUM or 10.0.NUM.7
on 2021-03-NUM at 12:NUM
model LETTERSNUM, size NUMxNUM
file_NUM.txt and WORD2.csv
"WORD WORD" said WORD
class="WORD-WORD CamelWord" id="WORDNUM"
""".strip().splitlines()
NAMES = """
key pwd pass passphrase credential credentials auth client_key clientSecret access_key secret_key private_key signing_key
auth_key encryption_key db_pass db_password DB_PWD SECRET_ACCESS_KEY SERVICE_KEY API_SECRET_KEY master_key app_secret
webhook_key session_key user_pass login_pwd refresh_token_value bearer access_code smtp_pass SSH_PASSPHRASE accountKey
""".split()
PREFIXES = "ghx_ tok_live_ sk_test_ pk_live_ key- pat- xo- glx- npx_ sk- rk_".split()
_WORDS = "river stone table green window market paper silver garden summer winter dragon monkey coffee orange planet soccer".split()
_HEX, _ALL = "0123456789abcdef", string.ascii_letters + string.digits


def marked_lines(per_pattern: int = 60, seed: int = 1, names=NAMES, prefixes=PREFIXES) -> list[str]:
    """Lines with their marks; the same for the same arguments."""
    rng = random.Random(seed)
    some = lambda letters, least, most: "".join(rng.choices(letters, k=rng.randint(least, most)))
    syllables = lambda n: "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") + rng.choice(["", "", "n", "r", "s"]) for _ in range(n))
    word = lambda: rng.choice(_WORDS) if rng.random() < 0.3 else syllables(rng.randint(1, 4))
    camel = lambda: "".join(word().title() for _ in range(rng.randint(2, 4)))

    def password() -> str:
        one = rng.choice([word, lambda: word().title()])() + some(string.digits, 1, 4)
        return one + rng.choice(["", word() + some(string.digits, 0, 3), rng.choice("-_.") + word().title()]) if len(one) > 5 else one + word() + "7"

    def value() -> str:
        return rng.choice([lambda: some(_ALL, 14, 44), lambda: some(_ALL, 14, 44), lambda: some(_ALL + "+/", 30, 60), password, password,
                           lambda: some(_HEX, 16, 23), lambda: some(string.ascii_letters, 12, 30), prefixed])()

    prefixed = lambda: rng.choice(prefixes) + some(_ALL, 20, 40)
    uuid = lambda: "-".join(some(_HEX, n, n) for n in (8, 4, 4, 4, 12))
    filled = {
        "NAME": lambda: rng.choice(names), "VALUE": lambda: f"[secret|{value()}]", "PREFIXED": lambda: f"[secret|{prefixed()}]",
        "WORD": word, "CamelWord": camel, "camelWord": lambda: word() + camel(), "NUM": lambda: str(rng.randint(1, 99_999)),
        "SHORTHEX": lambda: some(_HEX, 6, 12), "LETTERS": lambda: some(string.ascii_uppercase, 1, 4), "MIXED": lambda: some(_ALL, 11, 11),
        "UUID": uuid, "CAPITALS": lambda: f"{word()}_{word()}".upper(), "SHORT": lambda: rng.choice(["abc", "none", "yes", "null", "x", "12", "true", "xxx"]),
    }
    slot = re.compile("|".join(sorted(filled, key=len, reverse=True)))
    around = lambda: " ".join(word() for _ in range(rng.randint(0, 12)))
    return [f"{around()} {slot.sub(lambda m: filled[m[0]](), pattern)} {around()}" for pattern in [*SECRET, *OTHER] for _ in range(per_pattern)]


def labelled_lines(**options) -> list[tuple[str, list[tuple[int, int]]]]:
    """(text, places of its secrets) of every line."""
    return [(text, [span[:2] for span in spans]) for text, spans in map(unmarked, marked_lines(**options))]
