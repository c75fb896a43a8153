"""Text templates for common public licences and their notices, labelled with SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a licence's text or notice.

    Phrases in ``[[double brackets]]`` are required: a match must contain all of their bigrams. This
    prevents boilerplate shared by many licences from matching without the distinguishing name.
    """

    license: str
    text: str


_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    **{
        f"CC-{variant}-4.0": [
            f"CC {variant} 4.0",
            f"a Creative Commons {name} 4.0 International License",
        ]
        for variant, name in _CC_VARIANTS.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
# Alternative spellings, which must match exactly.
_ALIASES = {
    "AGPL-3.0": ["the GNU Affero General Public License v3.0"],
    "Apache-2.0": ["the Apache License 2.0"],
    "BSD-2-Clause": ["the 2-Clause BSD License"],
    "BSD-3-Clause": ["the 3-Clause BSD License"],
    "GPL-2.0": ["the GNU General Public License v2.0"],
    "GPL-3.0": ["the GNU General Public License v3.0"],
    "LGPL-3.0": ["the GNU Lesser General Public License v3.0"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
}
_OPENINGS = ["Licensed", "Released", "Distributed", "This work is licensed"]
# Notices that require the full licence name. Those starting with "is" match any short subject.
_NOTICES = [
    *(
        f"{subject}{verb} under {terms}[[{{}}]]."
        for subject in ("", "is ", "This project is ")
        for verb in ("licensed", "released", "distributed", "available")
        for terms in ("", "the terms of ")
    ),
    "This project is licensed under [[{}]] - see the LICENSE file for details.",
]

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the {} Public License as published by the Free Software Foundation, either version
{} of the License, or (at your option) any later version."""
_GPL_ONE_VERSION = """This program is free software: you can redistribute it and/or modify it under
the terms of the [[{} Public License]] [[version {}]] as published by the Free Software
Foundation."""
_GNU_LICENSES = [
    ("AGPL-3.0", "GNU Affero General", "3", "19 November 2007"),
    ("GPL-2.0", "GNU General", "2", "June 1991"),
    ("GPL-3.0", "GNU General", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Lesser General", "2", "June 1991"),
    ("LGPL-2.0", "GNU Library General", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General", "3", "29 June 2007"),
]
_AGPL_PREAMBLE = """The [[GNU Affero General]] Public License is a free, copyleft license for
software and other kinds of works, specifically designed to ensure cooperation with the community in
the case of network server software."""
_LGPL_PREAMBLE = """This version of the [[GNU Lesser General]] Public License incorporates the terms
and conditions of version 3 of the GNU General Public License, supplemented by the additional
permissions listed below."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ADVERTISING = """3. All [[advertising materials]] mentioning features or use of this software
must display the following acknowledgement: This product includes software developed by"""
_BSD_ENDORSEMENT = """be used to [[endorse or promote]] products derived from this software without
specific prior written permission."""
_BSD_NAMED = [
    "Neither the name of the copyright holder nor the names of its contributors may",
    "The name of the author may not",
]
_BSD_CLAUSES = [
    ("BSD-2-Clause", ""),
    *(("BSD-3-Clause", f"3. {subject} {_BSD_ENDORSEMENT}") for subject in _BSD_NAMED),
    *(
        ("BSD-4-Clause", f"{_BSD_ADVERTISING} 4. {subject} {_BSD_ENDORSEMENT}")
        for subject in _BSD_NAMED
    ),
]
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_CC_ACCEPTANCE = """By exercising the Licensed Rights (defined below), You accept and agree to be
bound by the terms and conditions of this Creative [[Commons {} 4.0]] International Public License
("Public License")."""
_CC0_WAIVER = """To the greatest extent permitted by, but not in contravention of, applicable law,
Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and
surrenders all of Affirmer's Copyright and Related Rights and associated claims and causes of
action, whether now known or unknown (including existing as well as future claims and causes of
action), in the Work (i) in all territories worldwide, (ii) for the maximum duration provided by
applicable law or treaty (including future time extensions), (iii) in any current or future medium
and for any number of copies, and (iv) for any purpose whatsoever, including without limitation
commercial, advertising or promotional purposes (the "Waiver")."""
_CC0_DEDICATION = """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain worldwide."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Often appears in the copyright statement above a licence and does not override that licence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = (
    *(
        Template(spdx_id, f"{opening} under {name}.")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for opening in _OPENINGS
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        Template(spdx_id, notice.format(name))
        for spdx_id, names in [*_LICENSE_NAMES.items(), *_ALIASES.items()]
        for name in names
        for notice in _NOTICES
    ),
    *(
        Template(spdx_id, text)
        for spdx_id, name, version, date in _GNU_LICENSES
        for text in (
            f"[[{name} Public License Version {version}, {date}]]",
            _GPL_ONE_VERSION.format(name, version),
        )
    ),
    *(
        Template(spdx_id, _GPL_GRANT.format(f"[[{name}]]", version))
        for spdx_id, name, version, _ in _GNU_LICENSES
        if name != "GNU General"
    ),
    *(
        Template(spdx_id, f"{_BSD_GRANT} {clauses} {_BSD_DISCLAIMER}")
        for spdx_id, clauses in _BSD_CLAUSES
    ),
    *(
        Template(f"CC-{variant}-4.0", _CC_ACCEPTANCE.format(name))
        for variant, name in _CC_VARIANTS.items()
    ),
    Template("AGPL-3.0", _AGPL_PREAMBLE),
    Template("CC0-1.0", _CC0_DEDICATION),
    Template("CC0-1.0", _CC0_WAIVER),
    Template("LGPL-3.0", _LGPL_PREAMBLE),
    Template("Apache-2.0", "[[Apache License Version 2.0, January 2004]]"),
    Template("Apache-2.0", _APACHE_GRANT),
    Template("Apache-2.0", f"{_APACHE_GRANT} {_APACHE_TERMS}"),
    Template("GPL-2.0", _GPL_GRANT.format("GNU General", 2)),
    Template("GPL-3.0", _GPL_GRANT.format("GNU General", 3)),
    Template("ISC", _ISC_GRANT),
    Template(RIGHTS_RESERVED, "All rights reserved."),
    Template("MIT", _MIT_GRANT),
    Template("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
    Template("MPL-2.0", _MPL_NOTICE),
)
