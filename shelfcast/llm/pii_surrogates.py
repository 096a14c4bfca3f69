"""Training data generation for an unlabelled corpus, by inserting synthetic PII into its excerpts.

The examples teach the tagger the corpus's ordinary text, the formats that the regex patterns miss, and
similar-looking non-PII values (hard negatives). All inserted values are randomly generated, not real PII.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from shelfcast.llm.pii_patterns import find_pattern_spans
from shelfcast.llm.tagger import Span

# In a template, # is a random digit and each <name> placeholder is filled by ``_sample_placeholder_value``.
PII_TEMPLATES = {
    "email": (
        "<user>@<host>.<tld>",
        "<user>@<host>.<word>.<tld>",
        "<user> @ <host>.<tld>",
        "<user>(at)<host>.<tld>",
        "<user>[at]<host>[dot]<tld>",
        "<user> [at] <host> [dot] <tld>",
        "<user> (at) <host> (dot) <tld>",
    ),
    "ip": (
        "<octet>.<octet>.<octet>.<octet>",
        "<octet>[.]<octet>[.]<octet>[.]<octet>",
        "<quad>:<quad>:<quad>:<quad>:<quad>:<quad>:<quad>:<quad>",
        "<quad>:<quad>::<quad>:<quad>",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "## ## ## ## ##",
        "####/#######",
    ),
    "secret": ("<hex>", "<hex>", "<key>", "<word>_<key>"),
}
# Optional surrounding context for each kind of PII.
CONTEXT_TEMPLATES = {
    "email": ("<{}>", "mail: {}", "contact {}."),
    "ip": ("host {}", "from {},", "({})"),
    "card": ("card {}", "card no. {}.", "{},"),
    "phone": ("tel. {}", "call {}.", "phone: {},"),
    "secret": (
        'token = "{}"',
        "api_key: {}",
        "password={}",
        "secret='{}'",
        "Bearer {}",
    ),
}
NON_PII_TEMPLATES = (
    "#",
    "##.",
    "###",
    "####",
    "#####",
    "(####)",
    "####-####",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##",
    "####-##-## ##:##:##",
    "version #.#.",
    "v#.##.#",
    "$#,###.##",
    "#,###,###",
    "##.#%",
    "#.#####",
    "<word>#",
    "<word>_<word>",
    "<word>.<tld>",
    "https://<word>.<tld>/<word>",
    '<word> = "<word>"',
    "(<word>)",
    "[<word>]",
    "@<word>",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "es", "fr", "co.uk")
PLACEHOLDER = re.compile(r"#|<(\w+)>")


def generate_surrogate_examples(
    excerpts: Sequence[str], n_examples: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` labelled texts, each with one synthetic value inserted between words of an excerpt.

    Regex matches are removed from the excerpts first, so the tagger does not learn them as non-PII.
    """
    rng, examples = Random(seed), []
    excerpt_words = [
        _remove_pattern_matches(excerpt).split(" ") for excerpt in excerpts
    ]
    for _ in range(n_examples if excerpt_words else 0):
        words = rng.choice(excerpt_words)
        position = rng.randrange(len(words) + 1)
        left_context = "".join(
            f"{word} "
            for word in words[max(0, position - rng.randint(0, 9)) : position]
        )
        right_context = "".join(
            f" {word}" for word in words[position : position + rng.randint(0, 9)]
        )
        if rng.random() < 0.3:
            examples.append(
                (
                    left_context
                    + _fill_template(rng.choice(NON_PII_TEMPLATES), words, rng)
                    + right_context,
                    [],
                )
            )
            continue
        kind = rng.choice(list(PII_TEMPLATES))
        value = _fill_template(rng.choice(PII_TEMPLATES[kind]), words, rng)
        prefix, suffix = (
            rng.choice(CONTEXT_TEMPLATES[kind]).split("{}")
            if rng.random() < 0.5
            else ("", "")
        )
        start = len(left_context) + len(prefix)
        examples.append(
            (
                left_context + prefix + value + suffix + right_context,
                [Span(kind, start, start + len(value))],
            )
        )
    return examples


def _remove_pattern_matches(text: str) -> str:
    matched_positions = {
        position
        for span in find_pattern_spans(text)
        for position in range(span.start, span.end)
    }
    return (
        "".join(char for i, char in enumerate(text) if i not in matched_positions)
        if matched_positions
        else text
    )


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    return PLACEHOLDER.sub(
        lambda match: _sample_placeholder_value(match[1], words, rng), template
    )


def _sample_placeholder_value(
    name: str | None, words: Sequence[str], rng: Random
) -> str:
    def sample_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    match name:
        case "word":
            word = rng.choice(words)
            use_corpus_word = word.isalpha() and len(word) < 20 and rng.random() < 0.5
            return (
                word
                if use_corpus_word
                else sample_string(string.ascii_lowercase, *range(2, 10))
            )
        case "user":
            templates = (
                "<word>",
                "<word>.<word>",
                "<word>_<word>",
                "<word>##",
                "<word>.##",
            )
            return _fill_template(rng.choice(templates), words, rng)
        case "host":
            return _fill_template(
                rng.choice(("<word>", "<word>", "<word>#", "<word>-<word>")), words, rng
            )
        case "tld":
            return rng.choice(TOP_LEVEL_DOMAINS)
        case "octet":
            return str(rng.randrange(rng.choice((10, 256, 256))))
        case "quad":
            return sample_string("0123456789abcdef", 2, 3, 4, 4)
        case "hex":
            return sample_string("0123456789abcdef", 32, 40, 64)
        case "key":
            return sample_string(string.ascii_letters + string.digits, 24, 32, 40)
    return rng.choice(string.digits)
