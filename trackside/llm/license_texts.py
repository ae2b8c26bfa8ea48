"""Texts of common public licences and licence notices, by SPDX identifier.

Long licences are whole texts in the folder `licenses`, one file each.  Copies of
them differ in a few known places, and each such form is listed: with or without
the part on how to apply the terms, and with each address that the publisher had.
"""

import re
from pathlib import Path

_MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NOTICES = [
    ("MIT", _MIT_TERMS),
    ("MIT", "MIT License\n\n" + _MIT_TERMS),
    ("ISC", _ISC_TERMS),
    ("ISC", "ISC License\n\n" + _ISC_TERMS),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
""" + _BSD_END),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]

_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]
_BY_POST = re.compile(r"write\s+to\s+the\s+Free\s+Software\s+Foundation,\s+Inc\.,\s+" + _ADDRESS.pattern)
_END = re.compile(r"END OF TERMS AND CONDITIONS|ADDENDUM: How to use")

#: Names that notices of one line use.
_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    **{
        f"{short}-{version}": [
            f"GNU {name}General Public License, version {version.removesuffix('.0')}", f"GNU {name}General Public License v{version}",
            f"GNU {short} v{version.removesuffix('.0')}", f"{short}v{version.removesuffix('.0')}", f"{short} {version}",
        ]
        for short, name, versions in [("GPL", "", ["2.0", "3.0"]), ("LGPL", "Lesser ", ["2.1", "3.0"])] for version in versions
    },
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0 1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
_SUBJECTS = ["", *[f"This {what} is " for what in ("work", "project", "software", "program", "library", "code", "file")]]


def _forms(text: str) -> set[str]:
    """A whole text as its copies have it."""
    online = _ADDRESS.sub("https://fsf.org/", _BY_POST.sub("see <https://www.gnu.org/licenses/>", text))
    whole = {text, online, *[_ADDRESS.sub(address, text) for address in _ADDRESSES]}
    ends = [(form, end) for form in whole if (end := _END.search(form))]
    return whole | {form[: end.start()] for form, end in ends} | {form[: end.end()] for form, end in ends if end[0].isupper()}


def _program_notices() -> list[tuple[str, str]]:
    """What the GNU licences have programs and libraries say."""
    notices = []
    for license_id, name, version in [
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
    ]:
        for what in ("program", "library"):
            ends = ["see <https://www.gnu.org/licenses/>", *[f"write to the Free Software Foundation, Inc., {place}" for place in _ADDRESSES]]
            notices += [(license_id, f"""This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.

This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details.

You should have received a copy of the GNU {name} Public License along with this {what}. If not, {end}.""") for end in ends]
    return notices


KNOWN_LICENSES = [
    *_NOTICES,
    ("MIT", "The MIT License\n\n" + _MIT_TERMS),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT_TERMS),
    ("BSD-2-Clause", "BSD 2-Clause License\n\n" + _BSD_START + _BSD_END),
    ("BSD-3-Clause", "BSD 3-Clause License\n\n" + dict(_NOTICES)["BSD-3-Clause"]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *_program_notices(),
    *[
        (license_id, f"{subject}{verb} under {article}{name}.")
        for license_id, names in _NAMES.items() for name in names for subject in _SUBJECTS
        for verb in ("licensed", "released", "distributed") for article in ("", "the ", "a ", "the terms of the ")
    ],
    *[(license_id, f"SPDX-License-Identifier: {license_id}{ending}") for license_id in _NAMES for ending in ("", "-only", "-or-later")],
    *[(path.stem, form) for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")) for form in sorted(_forms(path.read_text("utf-8")))],
]
