"""Text templates for common licenses and the short notices that reference them, labeled by SPDX ID."""

from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Names that notices use to refer to each license.
_LICENSE_ALIASES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
}
_NOTICE_FORMATS = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
]

# Standard text of the short licenses, and the standard file headers of the long ones.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}
Public License for more details. You should have received a copy of the GNU {kind} Public License along with this
program."""

_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

SHORT_TEMPLATES = (
    Template("Apache-2.0", _APACHE_HEADER),
    Template("BSD-2-Clause", _BSD.format("")),
    Template("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
    *(
        Template(spdx_id, _GNU_HEADER.format(kind=kind, version=version))
        for spdx_id, (kind, version, _) in _GNU_LICENSES.items()
    ),
    Template("ISC", _ISC),
    Template("MIT", _MIT),
    Template("MPL-2.0", _MPL_HEADER),
)

# AGPL passages that replace the GPL's preamble, section 13 and guidance on interactive programs.
_AFFERO_PREAMBLE = """The GNU Affero General Public License is a free, copyleft license for software and other kinds of
works, specifically designed to ensure cooperation with the community in the case of network server software. The
licenses for most software and other practical works are designed to take away your freedom to share and change the
works. By contrast, our General Public Licenses are intended to guarantee your freedom to share and change all versions
of a program--to make sure it remains free software for all its users. {} Developers that use our General Public
Licenses protect your rights with two steps: (1) assert copyright on the software, and (2) offer you this License which
gives you legal permission to copy, distribute and/or modify the software. A secondary benefit of defending all users'
freedom is that improvements made in alternate versions of the program, if they receive widespread use, become available
for other developers to incorporate. Many developers of free software are heartened and encouraged by the resulting
cooperation. However, in the case of software used on network servers, this result may fail to come about. The GNU
General Public License permits making a modified version and letting the public access it on a server without ever
releasing its source code to the public. The GNU Affero General Public License is designed specifically to ensure that,
in such cases, the modified source code becomes available to the community. It requires the operator of a network server
to provide the source code of the modified version running there to the users of that server. Therefore, public use of a
modified version, on a publicly accessible server, gives the public access to the source code of the modified version.
An older license, called the Affero General Public License and published by Affero, was designed to accomplish similar
goals. This is a different license, not a version of the Affero GPL, but Affero has released a new version of the Affero
GPL which permits relicensing under this license."""

_AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users interacting
with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software. This Corresponding Source shall include
the Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated
pursuant to the following paragraph. Notwithstanding any other provision of this License, you have permission to link or
combine any covered work with a work licensed under version 3 of the GNU General Public License into a single combined
work, and to convey the resulting work. The terms of this License will continue to apply to the part which is the
covered work, but the work with which it is combined will remain governed by version 3 of the GNU General Public
License."""

_AFFERO_APPENDIX = """If your software can interact with users remotely through a computer network, you should also make
sure that it provides a way for users to get its source. For example, if your program is a web application, its
interface could display a "Source" link that leads users to an archive of the code. There are many ways you could offer
source, and different solutions will be better for different programs; see section 13 for the specific requirements."""

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _build_affero_text(gpl_text: str) -> str:
    """Build the AGPL text from the Affero-specific passages and the sections it shares with GPL-3.0."""

    def extract_shared_passage(start: str, end: str) -> str:
        return gpl_text[gpl_text.index(start) : gpl_text.index(end)].replace(
            "GNU General", "GNU Affero General"
        )

    passages = [
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        extract_shared_passage(
            "Copyright (C) 2007", "The GNU General Public License is a free"
        ),
        _AFFERO_PREAMBLE.format(
            extract_shared_passage(
                "When we speak of free software", "To protect your rights"
            )
        ),
        extract_shared_passage("The precise terms and conditions", "13. Use with"),
        _AFFERO_SECTION,
        extract_shared_passage(
            "14. Revised Versions", "If the program does terminal interaction"
        ),
        _AFFERO_APPENDIX,
        extract_shared_passage(
            "You should also get your employer",
            "The GNU General Public License does not",
        ).replace("GPL", "AGPL"),
    ]
    return "\n\n".join(passages)


def _load_full_text_templates() -> list[Template]:
    """Load the full text of the long licenses, with and without their appendix.

    Older versions are included so that they are not misclassified as newer ones.
    """
    license_files = sorted(
        (files("firmpulse.llm") / "license_texts").iterdir(), key=lambda file: file.name
    )
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in license_files
    }
    texts["AGPL-3.0"] = _build_affero_text(texts["GPL-3.0"])
    return [
        *(Template(spdx_id, text) for spdx_id, text in texts.items()),
        *(
            Template(spdx_id, text.partition(_END_OF_TERMS)[0])
            for spdx_id, text in texts.items()
            if _END_OF_TERMS in text
        ),
        # LGPL-3.0 only adds permissions to the GPL, and the two are often distributed in one file.
        Template("LGPL-3.0", f"{texts['LGPL-3.0']}\n{texts['GPL-3.0']}"),
    ]


# A file may also reference a long license by its opening lines alone.
_TITLE_TEMPLATES = (
    Template(
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    *(
        Template(
            spdx_id, f"GNU {kind} Public License Version {version}, {release_date}"
        )
        for spdx_id, (kind, version, release_date) in _GNU_LICENSES.items()
    ),
    Template("MPL-2.0", "Mozilla Public License Version 2.0"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (
    *SHORT_TEMPLATES,
    *_load_full_text_templates(),
    *_TITLE_TEMPLATES,
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_ALIASES
    ),
    *(
        Template(spdx_id, notice_format.format(alias))
        for spdx_id in _LICENSE_ALIASES
        for alias in _LICENSE_ALIASES[spdx_id]
        for notice_format in _NOTICE_FORMATS
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
