"""Text templates for common licences and the notices that reference them."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """A licence text and the required phrases that distinguish it from similar licences."""

    license: str
    text: str
    requires: tuple[str, ...] = ()


# Licence names used in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-1.1": (
        "the Apache License, Version 1.1",
        "the Apache Software License, Version 1.1",
    ),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "EUPL-1.2": ("the EUPL, Version 1.2",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "Unlicense": ("the Unlicense",),
    "WTFPL": ("the WTFPL",),
    "Zlib": ("the zlib License",),
}

# Titles of licences that are too long to include in full.
_LICENSE_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
}

# Creative Commons licence conditions, valid combinations and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ADVERTISING = """
    All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the copyright holder."""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
    KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
    FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
    COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
    OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_DISCLAIMER = """
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
    either express or implied. See the License for the specific language governing permissions and
    limitations under the License."""

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""
# The variant and version substituted into the notice for each licence.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Licence texts and file headers. First paragraphs are often quoted alone, so they get their own templates.
_TEXT_TEMPLATES = (
    LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved."),
    LicenseTemplate("Apache-2.0", _APACHE_NOTICE, ("Apache License", "Version 2.0")),
    LicenseTemplate(
        "Apache-2.0",
        _APACHE_NOTICE + _APACHE_DISCLAIMER,
        ("Apache License", "Version 2.0"),
    ),
    LicenseTemplate(
        "BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER, ("must reproduce",)
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        ("endorse or promote",),
    ),
    LicenseTemplate(
        "BSD-4-Clause",
        _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        ("advertising materials", "endorse or promote"),
    ),
    LicenseTemplate(
        "CC0-1.0",
        """The person associating CC0 with a Work (the "Affirmer"), to the extent that he or she is
        an owner of Copyright and Related Rights in the Work, voluntarily elects to apply CC0 to the
        Work and publicly distribute the Work under its terms""",
        ("apply CC0",),
    ),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        ("permission notice",),
    ),
    LicenseTemplate("MIT", _MIT_GRANT, ("hereby granted",)),
    LicenseTemplate("MIT", _MIT_GRANT + _MIT_TERMS, ("hereby granted",)),
    LicenseTemplate(
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
        ("Mozilla Public License, v. 2.0",),
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software",),
    ),
)


def build_standard_templates() -> list[LicenseTemplate]:
    """Return the built-in templates. Those that name a licence require its name and version to match."""
    license_names = dict(_LICENSE_NAMES)
    for variant in _CC_VARIANTS:
        full_name = "-".join(
            _CC_CONDITIONS[condition] for condition in variant.split("-")
        )
        for version, scope in _CC_VERSIONS.items():
            license_names[f"CC-{variant}-{version}"] = (
                f"CC {variant} {version}",
                f"a Creative Commons {full_name} {version} {scope} License",
            )
    notices = [
        LicenseTemplate(license_id, f"{prefix} {name}", (_strip_article(name),))
        for license_id, aliases in license_names.items()
        for name in aliases
        for prefix in _NOTICE_PREFIXES
    ]
    gnu_notices = [
        LicenseTemplate(
            name,
            _GNU_NOTICE.format(variant, version),
            (f"GNU {variant}", f"version {version}"),
        )
        for name, (variant, version) in _GNU_LICENSES.items()
    ]
    spdx_tags = (
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in license_names
    )
    verbatim = [
        LicenseTemplate(name, text, (text,))
        for name, text in (*_LICENSE_TITLES.items(), *spdx_tags)
    ]
    return [*_TEXT_TEMPLATES, *gnu_notices, *notices, *verbatim]


def load_full_text_templates(directory: str | Path) -> list[LicenseTemplate]:
    """Load full-text templates from a local directory, using file names as licence identifiers."""
    files = sorted(file for file in Path(directory).iterdir() if file.is_file())
    return [
        LicenseTemplate(file.name.removesuffix(".txt"), file.read_text("utf-8"))
        for file in files
    ]


def _strip_article(name: str) -> str:
    """Strip a leading "a" or "the", unless that would leave too few words to form a bigram."""
    article, *rest = name.split()
    return " ".join(rest) if article in ("a", "the") and len(rest) > 1 else name
