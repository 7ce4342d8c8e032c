"""Which licences does a text state?

Known sentences of licence notices have identifiers. A text becomes the
sequence of identifiers of its known sentences, and a licence is found where
its own sequence occurs in that order, other sentences between them or not. All
of it is one pass of column functions over each row, without a shuffle.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences in normal form: lower case, other characters than letters and digits as one space.
# A * stands for up to twelve words, such as a holder's name.
SENTENCES = {
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
        "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-old-grant": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl2-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc0-waiver": "to the extent possible under law * waived all copyright and related or neighboring rights to *",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
}

# Rules in order: of two with the same licence either is enough.
RULES = [
    ("Apache-2.0", ["apache-short"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd3-short"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd2-short"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-short"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-old-grant"]),
    ("MPL-2.0", ["mpl2-short"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("CC0-1.0", ["cc0-short"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-short"]),
    ("Unlicense", ["unlicense-grant"]),
]

# What may follow "licensed under the", by the identifier of the whole sentence.
NAMES = {
    "apache-short": ["apache license 2 0", "apache license 2", "apache license 2 0 the license", "apache 2 0 license", "apache 2 license", "apache 2 0", "apache 2"],
    "mit-short": ["mit license", "mit", "mit license mit", "expat license"],
    "bsd3-short": ["bsd 3 clause license", "bsd 3 clause", "3 clause bsd license", "3 clause bsd", "new bsd license", "modified bsd license", "bsd 3 clause new or revised license"],
    "bsd2-short": ["bsd 2 clause license", "bsd 2 clause", "2 clause bsd license", "2 clause bsd", "simplified bsd license", "bsd 2 clause simplified license"],
    "isc-short": ["isc license", "isc"],
    "mpl2-short": ["mozilla public license 2 0", "mozilla public license 2", "mozilla public license mpl 2 0", "mpl 2 0", "mpl 2", "mpl 2 0 license"],
    "cc0-short": ["cc0", "cc0 license", "cc0 1 0", "cc0 1 0 universal", "cc0 1 0 universal license", "creative commons zero 1 0 universal", "creative commons cc0 1 0 universal", "creative commons cc0 1 0 universal license"],
    "unlicense-short": ["unlicense", "unlicense license"],
}

LATER = ["or later", "or later version", "or any later version", "or at your option any later version", "or newer"]
for _kind, _title, _version in [
    ("gpl", "general public license", "2 0"),
    ("gpl", "general public license", "3 0"),
    ("lgpl", "lesser general public license", "2 1"),
    ("lgpl", "lesser general public license", "3 0"),
    ("agpl", "affero general public license", "3 0"),
]:
    _number = _version.removesuffix(" 0")
    _id, _licence = _kind + _number.replace(" ", ""), f"{_kind.upper()}-{_version.replace(' ', '.')}"
    _called = [f"{name} {v}" for name in (f"gnu {_title}", _title, f"gnu {_title} {_kind}", f"gnu {_kind}", _kind) for v in {_version, _number}]
    _called += [f"{gnu}{_kind}v{v}" for gnu in ("", "gnu ") for v in {_version, _number}]
    NAMES[f"{_id}-short"] = [f"{name}{end}" for name in _called for end in ("", " only", " license")]
    NAMES[f"{_id}-later-short"] = [f"{name} {later}" for name in _called for later in LATER]
    _free = "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    SENTENCES[f"{_id}-free"] = f"{_free} {_title} as published by the free software foundation either version {_number} of the license or at your option any later version"
    SENTENCES[f"{_id}-only-free"] = f"{_free} {_title} version {_number} as published by the free software foundation"
    SENTENCES[f"{_id}-only-free-2"] = f"{_free} {_title} as published by the free software foundation version {_number} of the license"
    RULES += [(f"{_licence}-only", [f"{_id}-{x}"]) for x in ("short", "only-free", "only-free-2")]
    RULES += [(f"{_licence}-or-later", [f"{_id}-{x}"]) for x in ("later-short", "free")]

_TERMS = {"nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"], "nd": ["noderivatives", "no derivatives", "noderivs"]}
for _terms, _version in product(["nc", "", "sa", "nd", "nc sa", "nc nd"], ["4 0", "3 0"]):
    _short = f"by {_terms}".strip()
    _called = [" ".join(["creative commons attribution", *words]) for words in product(*(_TERMS[t] for t in _terms.split()))]
    _called += [f"cc {_short}", f"creative commons {_short}", *(f"{name} cc {_short}" for name in _called)]
    _ends = ["", " license", " international", " international license", " international public license", " unported", " unported license"]
    _id = f"cc-{_short.replace(' ', '-')}{'' if _version == '4 0' else '-3'}-short"
    NAMES[_id] = [f"{name} {_version}{end}" for name in _called for end in _ends]
    RULES.append((f"CC-{_short.upper().replace(' ', '-')}-{_version.replace(' ', '.')}", [_id]))

# Licences that contain another one's whole sequence.
WIDER = {"BSD-2-Clause": "BSD-3-Clause"}

# "This project is", "all of the code here is", but not "this is not" or "it uses a library that is".
_SUBJECT = r"(?:(?!(?:not|no|none|nothing|never|neither|nor|if|unless|that|which|who|uses?|using|licensed|license|under) )[a-z0-9]+ ){1,6}?(?:is|are) (?:also |hereby |dual )?"
_UNDER = (
    r"(?:(?:(?:made )?available|licensed|released|distributed|published|provided|offered|shared|covered) under |(?:spdx )?license(?: identifier)? )"
    r"(?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"
)
# Different wordings of one sentence become the same.
_SAME = [("licence", "license"), (r"\b(?:version |v ?)(?=[0-9])", ""), (f"^(?:[0-9a-z] )?(?:{_SUBJECT})?", ""), (f"^{_UNDER}", "licensed under ")]


def _plainest(sentence: str) -> str:
    for pattern, other in _SAME:
        sentence = re.sub(pattern, other, sentence)
    return sentence


def _spaced(pattern: str, between: str = r"[ \n]") -> str:
    return pattern.replace(" ", between)


def _wording(sentence: str) -> str:
    """A pattern for a sentence in its plainest form, whatever stands between its words."""
    words = {"license": "licen[cs]e ", "*": "(?:[a-z0-9]+ ){1,12}?"}
    parts = [words.get(w) or (f"(?:version |v ?)?{w} " if w[0].isdigit() else f"{w} ") for w in sentence.split()]
    return _spaced("".join(parts)[:-1] if parts[-1] != words["*"] else "".join(parts[:-1]) + "(?:[a-z0-9]+ ){0,11}[a-z0-9]+", r"[ \n|]")


def sentence_ids(plain: Column, sentences: dict[str, str], names: dict[str, list[str]]) -> Column:
    """Identifiers of the known sentences of a lower-case text, in text order.

    A sentence starts and ends at a line end, an empty line, or . : ; ! or ?
    before white space. Inside it, all of these count as a space, so a text may
    be wrapped, or hold a sentence a line, or both.
    """
    known = {_plainest(sentence): name for name, sentence in sentences.items()}
    whole = "|".join(_wording(s) for s in sorted(known, key=len, reverse=True))
    named = {name: i for i, some in names.items() for name in some}
    known |= {f"licensed under {name}": i for name, i in named.items()}
    short = "|".join(_wording(n) for n in sorted(named, key=len, reverse=True)) or "(?!)"
    under = _UNDER.replace("identifier)? )", "identifier)?[ \n|])")
    pattern = rf"(?<=[\n|])(?:[0-9a-z][ \n])?(?:{_spaced(_SUBJECT)})?(?:{_spaced(under)}(?:{short})|{whole or '(?!)'})(?=[\n|]| see )"
    # Line ends stay, other sentence ends become |.
    for old, new in [(r"\|", " "), (r"(?<=[0-9])\+(?![0-9+])", " or later"), (r"[.:;!?](?=\s)|\n[ \t\r]*(?=\n)", "|"), (r"[^a-z0-9\n|]+", " "), (r" ?([\n|])[ \n|]*", "$1")]:
        plain = F.regexp_replace(plain, old, new)
    found = F.regexp_extract_all(F.concat(F.lit("|"), F.trim(plain), F.lit("|")), F.lit(pattern), F.lit(0))

    def plainest(sentence: Column) -> Column:
        sentence = F.translate(sentence, "\n|", "  ")
        for old, new in _SAME:
            sentence = F.regexp_replace(sentence, old, new)
        for open_ended in (s for s in known if "*" in s):
            sentence = F.when(sentence.rlike(f"^{open_ended.replace('*', '.+')}$"), open_ended).otherwise(sentence)
        return sentence

    ids = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    return F.filter(F.transform(found, lambda s: F.element_at(ids, plainest(s))), lambda i: i.isNotNull())


def signal_words(sentences: list[str]) -> list[str]:
    """A few words of which every known sentence has at least one."""
    left, words = [set(s.split()) for s in sentences], []
    while left:
        counts = {w: sum(w in s for s in left) for s in left for w in s}
        # Short words are in most texts and tell nothing.
        words.append(max(counts, key=lambda w: (len(w) > 6, counts[w], w)))
        left = [s for s in left if words[-1] not in s]
    return words


def scan_licences(
    docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES, names: dict[str, list[str]] = NAMES
) -> DataFrame:
    """Find the licences stated in each whole ``text``.

    ``names`` are licence names that count after "licensed under the" and the
    like. Who or what is licensed may stand before a sentence.

    Returns a row per row of ``docs``: ``doc_id``, ``sentence_ids`` (the known
    sentences in text order) and ``licences`` (in rule order, each once). Both
    are empty for texts without any, null and empty ones included.
    """
    # Every sentence that names a licence has one of these before the name.
    plain, signal = F.lower("text"), F.col("text").rlike(r"(?i)\bunder\s|licen[cs]e")
    for word in signal_words([_plainest(s) for s in sentences.values()]):
        signal = signal | plain.contains(word)
    rows = docs.select("doc_id", F.when(signal, plain).alias("plain")).select("doc_id", sentence_ids(F.col("plain"), sentences, names).alias("sentence_ids"))
    rows = rows.select("doc_id", F.coalesce("sentence_ids", F.array().cast("array<string>")).alias("sentence_ids"))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))

    def states(licence: str) -> Column:
        orders = [" " + " (?:.* )?".join(order) + " " for name, order in rules if name == licence]
        return sequence.rlike("|".join(orders))

    found = dict.fromkeys(name for name, _ in rules)
    stated = [F.when(states(n) & ~(states(WIDER[n]) if WIDER.get(n) in found else F.lit(False)), n) for n in found]
    return rows.select("doc_id", "sentence_ids", F.array_compact(F.array(*stated)).alias("licences"))
