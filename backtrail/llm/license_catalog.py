"""Catalog of common licenses: full texts, standard headers and short notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# The license texts below are verbatim, because matching compares against their exact wording.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{title} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
}
# Standalone paragraphs that identify a license, as (license id, category, text).
_STATEMENTS = (
    ("Apache-2.0", "permissive", _APACHE_GRANT),
    ("MPL-2.0", "copyleft", _MOZILLA_HEADER),
    (
        "Unlicense",
        "permissive",
        "This is free and unencumbered software released into the public domain.",
    ),
    (RIGHTS_RESERVED, "proprietary", "All rights reserved."),
)
_GNU_FAMILIES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_CREATIVE_COMMONS_TERMS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
_SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
_VERBS = ("licensed", "released", "distributed", "available")


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield the SPDX identifier, category and text of every license variant in the catalog."""
    yield from _STATEMENTS
    for license_id, text in FULL_TEXTS.items():
        name = f"{license_id} License"
        titles = ("", name, f"The {name}", f"The {name} ({license_id})")
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield license_id, "permissive", f"{title}\n{rights_notice}\n{text}"
    for family, title, versions in _GNU_FAMILIES:
        for version, work in product(versions, ("program", "library", "file")):
            grant = _GNU_GRANT.format(
                work=work, title=title, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}", "copyleft", grant
    for license_id, category, names in _iter_named_licenses():
        yield license_id, category, f"SPDX-License-Identifier: {license_id}"
        for subject, verb, name in product(_SUBJECTS, _VERBS, (license_id, *names)):
            yield license_id, category, f"{subject} {verb} under {name}."


def _iter_named_licenses() -> Iterator[tuple[str, str, list[str]]]:
    for license_id in FULL_TEXTS:
        yield license_id, "permissive", [f"the {license_id} License"]
    yield "Apache-2.0", "permissive", [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ]
    yield "MPL-2.0", "copyleft", ["the Mozilla Public License, Version 2.0"]
    for family, title, versions in _GNU_FAMILIES:
        for version in versions:
            short_version = version.removesuffix(".0")
            full_names = [
                f"the {title}, version {number}" for number in (short_version, version)
            ]
            yield f"{family}-{version}", "copyleft", [
                *full_names,
                f"the {family}v{short_version}",
            ]
    yield "CC0-1.0", "permissive", ["CC0"]
    for (terms, title, category), version in product(
        _CREATIVE_COMMONS_TERMS, ("3.0", "4.0")
    ):
        jurisdiction = "International" if version == "4.0" else "Unported"
        name = f"a Creative Commons {title} {version} {jurisdiction} License"
        yield f"CC-{terms}-{version}", category, [name]
