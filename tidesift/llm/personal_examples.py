"""Training examples for the default personal data (PII) model. All names, numbers and secrets are synthetic.

The examples cover each entity kind's common formats and context cues, mixed with hard negatives that resemble PII.
"""

import random
import re
import string

from tidesift.llm.semi_markov import Example, Span
from tidesift.llm.span_features import CUE_WORDS, OTHER_WORDS

# Each entity kind has a list of (prefix, entity) template pairs; ``|`` separates alternatives.
# ``{9:2-4}`` expands to two to four characters from an alphabet below, and ``{title}`` to a word from that class.
_PERSON_TEMPLATES = (
    "{Word}|{Word} {Word}|{Word} {A:1}. {Word}|{A:1}. {Word}|{Word} {Word}-{Word}"
)
_DATE_TEMPLATES = "{9:4}-{9:2}-{9:2}|{9:2}/{9:2}/{9:4}|{9:1-2}.{9:1-2}.{9:4}|{9:1-2} {month} {9:4}|{month} {9:1-2}, {9:4}"
_CODE_TEMPLATES = (
    "{hex:16-24}|{hex:32}|{hex:40}|{hex:64}|{HEX:16-40}|{a:3-8}{9:2-4}|{any:6-40}{9:1}"
)
_ENTITY_TEMPLATES = {
    "secret": [
        (
            "{secret}=|{secret} = |{secret}: |{secret} is |api_{secret}=",
            _CODE_TEMPLATES,
        ),
        ('{secret} = "|{secret}="|{secret}=\'|"{secret}": "', _CODE_TEMPLATES),
        (
            "|{secret}=|{secret}: ",
            "AKIA{ANY:16}|AKIA{A:16}|ghp_{any:35}{9:1}|sk-{any:31}{9:1}",
        ),
    ],
    "person": [("{title}. |{title} |{name} is |{name}: |{name}, ", _PERSON_TEMPLATES)],
    "address": [
        (
            "|at |to ",
            "{9:1-4} {Word} {Street}|{9:1-4} {Word} {Word} {Street}|{Word} {Street} {9:1-3}",
        ),
        ("|at |to ", "{9:1-3} {street} {Word}|{Street} {Word} {9:1-3}"),
    ],
    "local_phone": [
        (
            "|{phone}: |{phone} ",
            "({9:3}) {9:3}-{9:4}|{9:3}-{9:3}-{9:4}|{9:3}.{9:3}.{9:4}",
        ),
        (
            "{phone}: |{phone} |{phone}. ",
            "{9:3}-{9:4}|{9:3-5} {9:6-8}|{9:3-5}/{9:6-8}|{9:3} {9:3} {9:3-4}|{9:10}",
        ),
    ],
    "spelled_email": [
        ("|mail ", "{word} at {word} dot {a:2-3}|{word}.{word} at {word} dot {a:2-3}"),
        ("|mail ", "{word} [at] {word} [dot] {a:2-3}|{word}(at){word}(dot){a:2-3}"),
    ],
    "national_id": [("|SSN |SSN: ", "{9:3}-{9:2}-{9:4}")],
    "bank_account": [("|IBAN |IBAN: ", "{A:2}{9:2} {9:4} {9:4} {9:4} {9:4} {9:2-4}")],
    "birth_date": [("{birth} |{birth}: |{birth} on ", _DATE_TEMPLATES)],
}
_HARD_NEGATIVE_TEMPLATES = [
    ("|on |since ", _DATE_TEMPLATES),
    ("|commit |sha: |id=", _CODE_TEMPLATES),
    ("|the |in ", _PERSON_TEMPLATES),
    (
        "{is} |{is}. |{is}, |{is} {word}. |{is} {word} |{is} {word} {word}. |at {word}. ",
        _PERSON_TEMPLATES,
    ),
    ("", "{A:10-30}|{ANY:10-30}"),
    ("|Version |version |v|{A:2}-{A:2} ", "{9:1}|{9:1}.{9:1}|{9:1-2}.{9:1-2}.{9:1-3}"),
    (
        "|page |no. |$",
        "{9:1-4}|{9:5-12}|{9:13-19}|{9:1-3},{9:3}|{9:1-3}.{9:2}|{9:4}-{9:4}|{9:1-3}-{9:1-4}|{9:2}:{9:2}",
    ),
    (
        "",
        "{9:1-4} {9:1-4} {9:1-4}|{9:4} {9:4} {9:4} {9:4}|{9:3}-{9:1}-{9:4}-{9:4}-{9:1}|{9:1-4} {Word} {word}",
    ),
    (
        "",
        "{9:1-3}.{9:1-3}.{9:1-3}.{9:1-3}|{word}.{9:2}@{word}{9:1}.{word}.com|{A:2-6}!! {A:2-6}!! {9:1-16}",
    ),
    (
        "|the |a ",
        "{secret} {word}|{secret} is {word}|{secret} {Word}|{name} {word}|{name}. {Word}",
    ),
    ("|the |a ", "{name} {word} {Word}|{name} is {word}|is {Word}|is {9:1-4}"),
    (
        "|the |a ",
        "{title} {word}|{title}. {word}|dot {word}|at {word} {word}|{phone} {word}|{street} {word}",
    ),
]
_ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "any": string.digits + string.ascii_letters,
    "ANY": string.digits + string.ascii_uppercase,
}
_FILLERS = "{word} |{word} |{word} {word} |{word}, |{word}. |{word}. {Word} |{word}.\n|a |at |{A:2-6} ".split(
    "|"
)
_ENDINGS = [
    " ",
    " ",
    " ",
    " ",
    ". ",
    ".\n",
    ", ",
    "\n",
    "; ",
    "!! ",
    ") ",
    "** ",
    " | ",
]
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)(?:-(\d+))?)?\}")


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` short texts, each with two entities or hard negatives among random filler words."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    text, spans = "", []
    for _ in range(2):
        kind = (
            rng.choice(["secret", *_ENTITY_TEMPLATES]) if rng.random() < 0.55 else None
        )
        templates = rng.choice(
            _ENTITY_TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES
        )
        prefix, body = (
            _fill_template(rng, rng.choice(alternatives.split("|")))
            for alternatives in templates
        )
        text += rng.choice(_ENDINGS) if text else ""
        text += (
            _fill_template(rng, rng.choice(_FILLERS))
            if text or rng.random() < 0.7
            else ""
        ) + prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(body)))
        text += body + (prefix[-1] if prefix.endswith(("'", '"')) else "")
    sentence_starters = [] if body[-1].islower() else ["{Word} {word}"] * 3
    suffix_parts = [
        rng.choice(_ENDINGS),
        _fill_template(rng, rng.choice(_FILLERS + sentence_starters)),
    ]
    return Example(text + "".join(suffix_parts[: rng.randrange(3)]), spans)


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        name, min_length, max_length = placeholder.groups()
        if min_length:
            return "".join(
                rng.choices(
                    _ALPHABETS[name],
                    k=rng.randint(int(min_length), int(max_length or min_length)),
                )
            )
        if name.lower() == "word":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        else:
            word = rng.choice((CUE_WORDS | OTHER_WORDS)[name.lower()])
            word = rng.choice([word, word.title(), word.upper()])
        return word.title() if name.istitle() else word

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
