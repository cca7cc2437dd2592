"""Licence texts and notices that the licence scan knows, by SPDX identifier.

The longer licences are the files ``whole_licenses/<identifier>.txt``. The first paragraph of each text is its heading.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Whole licences, without their copyright lines.
MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

# Headings that stand above a licence besides the one in its text.
HEADINGS = {
    "MIT": ["The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "BSD License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Names by which notices call a licence.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
for kind, short, versions in (("", "GPL", "23"), ("Lesser ", "LGPL", ("2.1", "3")), ("Affero ", "AGPL", "3")):
    for version in versions:
        full = f"the GNU {kind}General Public License"
        NAMES[f"{short}-{version if '.' in version else version + '.0'}-only"] = [
            *(f"{full}{v}" for v in (f", version {version}", f" v{version}", f" v{version}.0", f" {version}.0")),
            *(f"the {short}{v}" for v in (f"v{version}", f" v{version}", f", version {version}", f" {version}.0")),
        ]

SUBJECTS = ["", *(f"This {what} is " for what in ("work", "software", "project", "program", "library", "code", "file", "document"))]
VERBS = ["licensed", "released", "distributed", "published", "available"]

# Lines of the notices that licences ask to put into source files, as these are usually broken, and in one line.
FILE_NOTICES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this"),
]


def editions(license: str, text: str) -> set[str]:
    """The forms in which a whole licence is handed on: with each usual heading or none, and with or without the advice on
    its use that follows the terms."""
    heading, body = text.strip().split("\n\n", 1)
    terms = re.split(r"\n[^\w\n]*(END OF TERMS AND CONDITIONS)[^\n]*", body, maxsplit=1)
    bodies = [body, terms[0], "\n".join(terms[:2])]
    return {f"{h}\n\n{b}" for h in ("", heading, *HEADINGS.get(license, [])) for b in bodies}


def whole_licenses() -> list[tuple[str, str]]:
    """(licence, text) of every whole licence."""
    found = [f for f in files("pinwheel.llm").joinpath("whole_licenses").iterdir() if f.name.endswith(".txt")]
    return [("MIT", MIT), ("ISC", ISC), *((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in found)]


def notices() -> list[tuple[str, str]]:
    """(licence, text) of sentences that put the text around them under a licence."""
    named = [(k, f"{s}{v} under {n}") for k, names in NAMES.items() for n in names for s in SUBJECTS for v in VERBS]
    ids = {*NAMES, *(k for k, _ in whole_licenses())}
    ids |= {k.replace("-only", "-or-later") for k in ids}
    return [*named, *((k, f"SPDX-License-Identifier: {k}") for k in sorted(ids)), *FILE_NOTICES]


# (licence, text)
KNOWN = [*((k, edition) for k, text in whole_licenses() for edition in sorted(editions(k, text))), *notices()]
