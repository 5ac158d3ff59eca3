"""Licence text normalization, and a catalog of digests of known normalized licences."""

import csv
import hashlib
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple, Self

PREFIX_LENGTH = 16

_LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")

_WORD = re.compile(r"[^\W_]+|[&©]")

# Require a year, placeholder or copyright symbol, so licence clauses about copyright don't match.
_COPYRIGHT_LINE = re.compile(
    r"[\W_]*?(?:copyright:?\s*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*(?:copyright|\d{4}))"
)
_RIGHTS_RESERVED = "all rights reserved"

# Spelling variants that licences use interchangeably, mapped to their canonical form.
_CANONICAL_SPELLINGS = {
    "&": "and",
    "©": "c",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Aliases used in one-line licence notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "ISC": (),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
}
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")


class LicenseText(NamedTuple):
    """A licence text fingerprint. The prefix (``opening``) and ``length`` locate candidates."""

    license: str
    digest: str
    opening: str
    length: int

    @classmethod
    def of(cls, license_id: str, text: str) -> Self:
        normalized = "".join(normalize_lines(text))
        if len(normalized) < PREFIX_LENGTH:
            raise ValueError(
                f"the text for {license_id} is too short to identify a licence"
            )
        return cls(
            license_id, digest(normalized), normalized[:PREFIX_LENGTH], len(normalized)
        )


def normalize_lines(text: str) -> list[str]:
    """Reduce each line to case-folded letters and digits, using canonical spellings.

    Copyright notices are blanked, except for "all rights reserved". Whitespace is removed, so the
    joined lines are the same regardless of line wrapping, hyphenation or comment markers.
    """
    lines = []
    for line in unicodedata.normalize("NFKC", text).casefold().split("\n"):
        if _COPYRIGHT_LINE.match(line):
            line = _RIGHTS_RESERVED if _RIGHTS_RESERVED in line else ""
        words = _WORD.findall(line)
        lines.append("".join(map(_CANONICAL_SPELLINGS.get, words, words)))
    return lines


def digest(normalized_text: str) -> str:
    return hashlib.sha256(normalized_text.encode()).hexdigest()


def read_license_texts(directory: str | Path) -> list[LicenseText]:
    """Load each ``<licence>.txt`` or ``<licence>_<variant>.txt`` file in a local directory."""
    paths = sorted(Path(directory).glob("*.txt"))
    return [
        LicenseText.of(path.stem.split("_")[0], path.read_text("utf-8"))
        for path in paths
    ]


@cache
def standard_catalog() -> tuple[LicenseText, ...]:
    """Return common licences and their standard notices. Long texts are stored as digests only."""
    reader = csv.DictReader(
        (_LICENSE_TEXTS_DIR / "long_texts.csv").read_text("utf-8").splitlines()
    )
    long_texts = (LicenseText(**row | {"length": int(row["length"])}) for row in reader)
    return tuple(
        dict.fromkeys(
            [*read_license_texts(_LICENSE_TEXTS_DIR), *long_texts, *_generate_notices()]
        )
    )


def _generate_notices() -> Iterator[LicenseText]:
    yield LicenseText.of("LicenseRef-All-Rights-Reserved", _RIGHTS_RESERVED)
    for license_id, aliases in _LICENSE_NAMES.items():
        yield LicenseText.of(license_id, f"SPDX-License-Identifier: {license_id}")
        for name in (license_id, *aliases):
            full_name = f"the {name}" if "License" in name else f"the {name} License"
            yield from (
                LicenseText.of(license_id, f"{subject} {verb} under {variant}")
                for subject in _NOTICE_SUBJECTS
                for verb in _NOTICE_VERBS
                for variant in (name, full_name, full_name.replace("the", "a", 1))
            )
