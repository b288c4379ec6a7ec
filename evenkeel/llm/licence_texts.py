"""Well-known licence texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Full texts of the short licences and standard file headers of the long ones.
TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
""",
    "BSD-2-Clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "GPL-2.0-or-later": """
This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the
License, or (at your option) any later version.
""",
    "GPL-3.0-or-later": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.
""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Licence aliases used in notices, in addition to the SPDX identifier.
NAMES = {
    "MIT": [],
    "ISC": [],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "LGPL-2.1-only": [
        "GNU Lesser General Public License, version 2.1",
        "LGPL-2.1",
        "LGPLv2.1",
    ],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
    ],
}

# A one-line notice is one phrase from each list, a licence name and an optional "License" suffix.
NOTICE_PHRASES = (
    ["", "This work is", "This project is", "This software is", "This file is"],
    ["licensed under", "released under", "distributed under", "available under"],
    ["", "the", "a", "the terms of the"],
)


def full_texts() -> Iterator[tuple[str, str]]:
    """Yield (licence, text) variants: untitled, titled and, for some, the first paragraph only."""
    for licence, text in TEXTS.items():
        for title in ("", f"{licence} License", f"The {licence} License ({licence})"):
            yield licence, f"{title}\n{text}"
    for licence in ("MIT", "ISC", "Apache-2.0"):
        yield licence, TEXTS[licence].partition("\n\n")[0]


def long_texts() -> Iterator[tuple[str, str]]:
    """Yield (licence, text) for each long licence, with and without any "how to apply" appendix."""
    for file in (files("evenkeel.llm") / "long_licences").iterdir():
        licence = file.name.removesuffix(".txt")
        text = file.read_text("utf-8")
        yield licence, text
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield licence, terms + end_marker
