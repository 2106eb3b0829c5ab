"""Default licence texts and notices used by the licence scanner."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text or notice. A match must contain `name`, because two notices may differ by only one word."""

    license_id: str
    text: str
    name: str = ""


# The published texts of the long licences, each in a file named by its SPDX identifier.
FULL_TEXTS_DIR = Path(__file__).with_name("license_texts")

# Phrases that precede the licence name in a notice.
NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)
# The last token of each phrase that negates a notice, e.g. "longer" for "no longer" and "t" for "isn't".
NEGATION_WORDS = ("not", "never", "longer", "t")

# Common licence names, keyed by SPDX identifier. Unversioned identifiers cover notices that omit the version.
LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "GPL": ("GNU General Public License", "GNU GPL"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "LGPL": ("GNU Lesser General Public License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License",),
    "GFDL": ("GNU Free Documentation License",),
    "CC0-1.0": ("CC0",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-3.0": ("CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
}

# The published texts of the short licences, and the standard file headers of the long ones.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
"""


def standard_templates() -> list[LicenseTemplate]:
    """Build templates for the texts above, the full texts, every notice prefix and name pair, and every SPDX tag.

    A copy of a full licence shares far more bigrams with its own template than with any notice, so the full-text
    match outranks any notices quoted inside it.
    """
    lgpl_header = GPL_HEADER.replace("General Public", "Lesser General Public")
    agpl_header = GPL_HEADER.replace("General Public", "Affero General Public")
    texts = [
        LicenseTemplate("MIT", MIT_TEXT),
        LicenseTemplate("ISC", ISC_TEXT),
        LicenseTemplate("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
        LicenseTemplate(
            "BSD-3-Clause", BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER
        ),
        LicenseTemplate("Apache-2.0", APACHE_HEADER),
        LicenseTemplate("GPL-2.0", GPL_HEADER.format(version=2), "version 2 of"),
        LicenseTemplate("GPL-3.0", GPL_HEADER.format(version=3), "version 3 of"),
        LicenseTemplate("LGPL-2.1", lgpl_header.format(version=2.1), "version 2.1 of"),
        LicenseTemplate("LGPL-3.0", lgpl_header.format(version=3), "version 3 of"),
        LicenseTemplate("AGPL-3.0", agpl_header.format(version=3), "version 3 of"),
        LicenseTemplate(
            "All-Rights-Reserved", "All rights reserved", "All rights reserved"
        ),
    ]
    texts += [
        LicenseTemplate(path.stem, path.read_text("utf-8"))
        for path in sorted(FULL_TEXTS_DIR.glob("*.txt"))
    ]
    notices = [
        LicenseTemplate(
            license_id, f"{prefix} {article} {name}", f"{article or prefix} {name}"
        )
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
        for article in ("the", "a", "")
    ]
    tags = [
        LicenseTemplate(
            license_id,
            f"SPDX-License-Identifier: {license_id}",
            f"Identifier: {license_id}",
        )
        for license_id in LICENSE_NAMES
    ]
    return texts + notices + tags
