"""Wordings by which texts state their license: short statements, file headers
and whole license texts, each version on its own."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from typing import NamedTuple


class Notice(NamedTuple):
    """A wording and the license it stands for.

    ``must`` is a regular expression for what tells the license from its
    neighbours, such as its version: a passage without it is another license,
    however alike the rest may be.
    """

    license: str
    text: str
    must: str = ""


LEADS = ("Licensed under", "This work is licensed under", "Released under", "Distributed under", "Available under",
         "Published under")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted"
BSD_TERMS = BSD_OPENING + """ provided that the following conditions are met: 1. Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. """
BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization. """
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

ISC_DISCLAIMER = """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
UNLICENSE_REST = """ In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and
all copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large
and to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use
this software in a product, an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered
source versions must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice
may not be removed or altered from any source distribution."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License."""

MPL_OPENING = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
MPL_HEADER = MPL_OPENING + """. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

GNU_GRANT = "This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
GNU_LATER = " as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
GNU_WARRANTY = """ This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

GNU = [("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Library General", ("2.0",)),
       ("LGPL", "Lesser General", ("2.1", "3.0")), ("AGPL", "Affero General", ("3.0",))]
CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = {"1.0": "", "2.0": "", "2.5": "", "3.0": " Unported", "4.0": " International"}


def number(version: str) -> str:
    """Expression for a version number that stands alone; 3 and 3.0 are the same."""
    major, minor = version.split(".")
    return rf"(?<![\d.]){major}" + (r"(?:\.0)?" if minor == "0" else rf"\.{minor}") + r"(?!\.?\d)"


def _named() -> list[Notice]:
    """Names of licenses as they stand after 'licensed under'."""
    names = [Notice("MIT", "the MIT License", r"\bMIT\b"), Notice("ISC", "the ISC License", r"\bISC\b"),
             Notice("BSD", "the BSD License", r"\bBSD\b"), Notice("Unlicense", "the Unlicense", "unlicense"),
             Notice("Zlib", "the zlib License", r"\bzlib\b"), Notice("CC0-1.0", "CC0 1.0", r"CC[ -]?0"),
             Notice("BSL-1.0", "the Boost Software License, Version 1.0", number("1.0")),
             Notice("Apache", "the Apache License", r"\bApache\b")]
    for n, word in (("2", "two"), ("3", "three"), ("4", "four")):
        names += [Notice(f"BSD-{n}-Clause", f"the {text} License", rf"\b(?:{n}|{word})[\W_]*clause")
                  for text in (f"BSD {n}-Clause", f"{n}-clause BSD")]
    for version in ("1.1", "2.0"):
        names += [Notice(f"Apache-{version}", text, number(version)) for text in (
            f"the Apache License, Version {version}", f"the Apache License {version}", f"the Apache {version} License")]
        names += [Notice(f"MPL-{version}", f"the {text} {version}", number(version)) for text in (
            "Mozilla Public License, version", "Mozilla Public License", "MPL")]
    for version in ("1.0", "2.0"):
        names.append(Notice(f"EPL-{version}", f"the Eclipse Public License, version {version}", number(version)))
    for short, kind, versions in GNU:
        name, own = f"GNU {kind} Public License", rf"\b{kind.split()[0]}\b"
        names += [Notice(short, f"the {name}", own), Notice(short, f"the GNU {short}", rf"\b{short}")]
        for version in versions:
            v = version.removesuffix(".0")
            names += [Notice(f"{short}-{version}", text, rf"{own}.*{number(version)}") for text in (
                f"the {name}, version {v}", f"the {name} v{v}")]
            names.append(Notice(f"{short}-{version}", f"version {v} of the {name}", rf"{number(version)}.*{own}"))
            names += [Notice(f"{short}-{version}", text, rf"\b{short}.*{number(version)}") for text in (
                f"the GNU {short} version {v}", f"the GNU {short} v{v}", f"the {short} version {v}", f"the {short} v{v}")]
    for kind, (version, region) in product(CC_KINDS, CC_VERSIONS.items()):
        parts = [CC_PARTS[p] for p in kind.split("-")]
        spelled = r"[\W_]*".join(parts).replace("nC", r"n[\W_]*C").replace("eA", r"e[\W_]*A").replace("oD", r"o[\W_]*D")
        short = r"[\W_]*".join(kind.split("-"))
        names.append(Notice(f"CC-{kind}-{version}", f"CC {kind} {version}", rf"\bCC[\W_]*{short}[\W_]*{number(version)}"))
        names += [Notice(f"CC-{kind}-{version}", f"a Creative Commons {'-'.join(parts)} {version}{end} License",
                         rf"{spelled}[\W_]*{number(version)}") for end in dict.fromkeys(("", region))]
    return names


def standard_notices() -> list[Notice]:
    """All wordings, with the whole texts in ``license_texts`` up to the end of their terms."""
    notices = [n._replace(text=f"{lead} {n.text}") for lead, n in product(LEADS, _named())]
    notices += [
        Notice("all rights reserved", "All rights reserved"),
        Notice("MIT", MIT), Notice("MIT (opening only)", MIT[:MIT.index(" and associated")].replace("\n", " ")),
        Notice("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER), Notice("BSD (opening only)", BSD_OPENING),
        Notice("BSD-3-Clause", BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER, "endorse"),
        Notice("BSD-4-Clause", BSD_TERMS + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER, "advertising"),
        Notice("ISC", ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER, "provided that"), Notice("ISC", ISC_GRANT + ISC_CONDITION, "provided that"),
        Notice("0BSD", ISC_GRANT + "." + ISC_DISCLAIMER, r"granted\W+THE SOFTWARE"),
        Notice("Unlicense", UNLICENSE + UNLICENSE_REST), Notice("Unlicense", UNLICENSE), Notice("Zlib", ZLIB),
        Notice("Apache-2.0", APACHE_HEADER, number("2.0")),
        Notice("MPL-2.0", MPL_HEADER, number("2.0")), Notice("MPL-2.0", MPL_OPENING, number("2.0")),
    ]
    for short, kind, versions in GNU:
        name, own = f"GNU {kind} Public License", rf"GNU[\W_]+{kind.split()[0]}\b"
        for version in versions:
            v, must = version.removesuffix(".0"), rf"{own}.*version[\W_]+{number(version)}"
            grant = (GNU_GRANT + GNU_LATER).format(name=name, version=v)
            notices += [Notice(f"{short}-{version}", text, must) for text in (
                grant + GNU_WARRANTY.format(name=name), grant,
                GNU_GRANT.format(name=name) + f" version {v} as published by the Free Software Foundation.")]
    tags = {n.license for n in notices if n.license[-1].isdigit() or n.license in ("MIT", "ISC", "0BSD", "Unlicense", "Zlib")}
    tags |= {f"BSD-{n}-Clause" for n in (2, 3, 4)}
    notices += [Notice(tag, f"SPDX-License-Identifier: {tag}", rf":\W*{tag.replace('.', '[.]')}(?![\w.]|-(?!only|or-later))")
                for tag in sorted(tags)]
    # The Affero license repeats most of GPL 3, but not the date in its title.
    must = {"GPL-3.0": r"29[\W_]+June[\W_]+2007"}
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        terms = path.read_text(encoding="utf-8").partition("END OF TERMS AND CONDITIONS")[0]
        notices.append(Notice(path.stem, terms, must.get(path.stem, "")))
    return notices
