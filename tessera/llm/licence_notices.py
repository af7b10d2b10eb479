"""What licences look like in files: headers, names, whole short licences and the openings and grants of long ones.

Words in braces must all stand in a notice, or one of a similar licence would
pass.  Spelling, signs and order don't matter; see ``licences.notice_words``.
"""

from __future__ import annotations

_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """{Redistribution} and use in source and binary {forms}, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse} or promote products derived from this software without specific prior written permission. """
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_FREE_COPY = """Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim
copies of this license document, but changing it is not allowed."""


def _gnu(name: str, short: str, version: str, dated: str) -> list[str]:
    """The header, names and opening of a GNU licence; ``name`` and ``version`` have their braces."""
    return [
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
        published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
        more details. You should have received a copy of the {name} along with this program. If not, see
        <https://www.gnu.org/licenses/>.""",
        f"under the terms of the {name}, version {version}",
        f"This program is licensed under the {name}, version {version}",
        f"{name} version {version}",
        f"{short} {version}",
        f"{name} Version {version}, {dated} {_FREE_COPY}",
    ]


def _creative_commons(code: str, name: str) -> list[str]:
    return [
        f"Licensed under {{CC {code} 4}}.0",
        f"{{CC {code} 4}}.0",
        f"This work is licensed under a {{Creative Commons {name} 4}}.0 International License",
        f"{{Creative Commons {name} 4}}.0 International",
        f"https://{{creativecommons}}.org/licenses/{{{code}/4}}.0",
    ]


_NOTICES = {
    "0BSD": [
        """{Permission} to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is
        hereby {granted}. """
        + _ISC_END,
    ],
    "AGPL-3.0": _gnu("GNU {Affero} General Public License", "{AGPL}", "{3}", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the {Apache} License, Version {2}.0",
        "{Apache License} {2}.0",
        "{Apache 2}.0",
        """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
        """{Apache} License Version {2}.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
        REPRODUCTION, AND DISTRIBUTION 1. Definitions.""",
        """Grant of Copyright License. Subject to the terms and conditions of this License, each {Contributor} hereby
        grants to You a {perpetual}, worldwide, non-exclusive, no-charge, royalty-free, {irrevocable} copyright license
        to reproduce, prepare Derivative Works of, publicly display, publicly perform, {sublicense}, and distribute the
        Work and such Derivative Works in Source or Object form.""",
    ],
    "BSD-2-Clause": ["{BSD 2 Clause} License", "{Simplified BSD} License", _BSD + _WARRANTY],
    "BSD-3-Clause": [
        "Use of this source code is governed by a {BSD}-style {license}",
        "{BSD 3 Clause} License",
        "{New BSD License}",
        _BSD + _NO_ENDORSEMENT + _WARRANTY,
    ],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY NC", "Attribution NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY NC ND", "Attribution NonCommercial NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY NC SA", "Attribution NonCommercial ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY ND", "Attribution NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY SA", "Attribution ShareAlike"),
    "CC0-1.0": [
        "{CC0 1}.0 Universal",
        "{Creative Commons Zero}",
        """To the greatest extent permitted by, but not in contravention of, applicable law, {Affirmer} hereby overtly,
        fully, permanently, irrevocably and unconditionally {waives}, abandons, and surrenders all of Affirmer's
        Copyright and Related Rights""",
    ],
    "GPL-1.0": [
        f"{{GNU General Public License}} Version {{1}}, February {{1989}} {_FREE_COPY}",
        """This {License} Agreement applies to any {program} or other work which contains a notice placed by the copyright
        holder saying it may be distributed under the terms of this {General Public} License.""",
    ],
    "GPL-2.0": _gnu("{GNU General Public License}", "{GPL}", "{2}", "June 1991")
    + [
        """The "{Program}", below, refers to any such program or work, and a "work based on the Program" means either the
        Program or any {derivative} work under copyright law: that is to say, a work containing the Program or a portion
        of it, either verbatim or with modifications and/or translated into another language.""",
    ],
    "GPL-3.0": _gnu("{GNU General Public License}", "{GPL}", "{3}", "29 June 2007")
    + ['"This License" refers to version {3} of the {GNU General Public License}.'],
    "ISC": [
        "{ISC License}",
        """{Permission} to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is
        hereby {granted}, {provided} that the above copyright notice and this permission notice appear in all copies. """
        + _ISC_END,
    ],
    "LGPL-2.0": _gnu("GNU {Library} General Public License", "{LGPL}", "{2}.0", "June 1991"),
    "LGPL-2.1": _gnu("GNU {Lesser} General Public License", "{LGPL}", "{2.1}", "February 1999"),
    "LGPL-3.0": _gnu("GNU {Lesser} General Public License", "{LGPL}", "{3}", "29 June 2007")
    + ["This library is licensed under the GNU {Lesser} General Public License, version {3}"],
    "MIT": [
        "Released under the {MIT License}",
        "{MIT License}",
        """{Permission} is hereby {granted}, free of {charge}, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2}.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, version {2}.0",
        "{Mozilla Public License} Version {2}.0",
        "{MPL 2}.0",
        """"{Secondary} License" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public
        License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those
        licenses.""",
        """Each {Contributor} hereby grants You a world-wide, royalty-free, non-exclusive license: under intellectual
        property rights (other than patent or trademark) Licensable by such Contributor to use, reproduce, make
        available, modify, display, perform, distribute, and otherwise {exploit} its {Contributions}""",
    ],
    "Unicode-3.0": [
        """{Permission} is hereby {granted}, free of {charge}, to any person obtaining a copy of {data files} and any
        associated documentation (the "Data Files") or software and any associated documentation (the "Software") to deal
        in the Data Files or Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, and/or sell copies of the Data Files or Software, and to permit persons to whom the
        Data Files or Software are furnished to do so, provided that either (a) this copyright and permission notice
        appear with all copies of the Data Files or Software, or (b) this copyright and permission notice appear in
        associated Documentation.""",
    ],
    "Unlicense": [
        "under the {Unlicense}",
        """This is free and {unencumbered} software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ],
    "Zlib": [
        "{zlib License}",
        """This software is provided 'as-is', without any express or implied {warranty}. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and {redistribute} it freely,
        subject to the following restrictions: 1. The origin of this software must not be {misrepresented}; you must not
        claim that you wrote the original software.""",
    ],
}

# Pairs of an SPDX identifier and a notice.
NOTICES = [(licence, text) for licence, texts in _NOTICES.items() for text in texts]
