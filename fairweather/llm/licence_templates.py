"""Default licence templates, used when a scan is not given custom ones."""

import re

# Maps each SPDX identifier to the names used for that licence in notices.
_NAMES = {
    "MIT": ("the MIT License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
}

# GNU licences as (abbreviation, name, version, date in the title of the full text).
_GNU_LICENCES = (
    ("GPL", "General Public License", "1", "February 1989"),
    ("GPL", "General Public License", "2", "June 1991"),
    ("GPL", "General Public License", "3", "29 June 2007"),
    ("LGPL", "Library General Public License", "2", "June 1991"),
    ("LGPL", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "Affero General Public License", "3", "19 November 2007"),
    ("GFDL", "Free Documentation License", "1.2", "November 2002"),
    ("GFDL", "Free Documentation License", "1.3", "3 November 2008"),
)

# Maps abbreviated Creative Commons licence conditions to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Maps each Creative Commons version to the name of its jurisdiction-neutral variant.
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Notice templates, each with a placeholder for the licence name.
_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
)

# Opening lines of the long licence texts, which are enough to identify them.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. Commercial Use means distribution",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}

# Standard licence texts and file headers, as officially published.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.

You should have received a copy of the GNU {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {third}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


def _identifier(abbreviation: str, version: str) -> str:
    return f"{abbreviation}-{float(version)}"


STANDARD_TEXTS = {
    "MIT": _MIT,
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD.format(third=""),
    "BSD-3-Clause": _BSD.format(third=_BSD_THIRD_CLAUSE),
    "ISC": _ISC,
    "MPL-2.0": _MOZILLA,
    **{
        _identifier(abbreviation, version): _GNU.format(name=name, version=version)
        for abbreviation, name, version, _ in _GNU_LICENCES
        if abbreviation != "GFDL"
    },
    "LicenseRef-all-rights-reserved": "All rights reserved.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (licence, template) pairs for standard texts, their opening paragraphs, titles, notices and SPDX tags."""
    names, titles, tags = dict(_NAMES), dict(_TITLES), set()
    for abbreviation, name, version, date in _GNU_LICENCES:
        licence = _identifier(abbreviation, version)
        names[licence] = (
            f"the GNU {name}, version {version}",
            f"the GNU {abbreviation} v{version}",
        )
        titles[licence] = f"GNU {name} Version {version}, {date}"
        tags |= {(licence, f"{licence}-{scope}") for scope in ("only", "or-later")}
    for abbreviation, conditions in _CREATIVE_COMMONS.items():
        for version, variant in _CREATIVE_COMMONS_VERSIONS.items():
            full_name = f"a Creative Commons {conditions} {version} {variant} License"
            names[f"CC-{abbreviation}-{version}"] = (
                f"CC {abbreviation} {version}",
                full_name,
            )
    tags |= {(licence, licence) for licence in names}

    unnumbered = {
        licence: re.sub(r"(?<!\S)\d\. ", "", text)
        for licence, text in STANDARD_TEXTS.items()
    }
    texts = STANDARD_TEXTS.items() | unnumbered.items()
    first_paragraphs = {(licence, text.partition("\n\n")[0]) for licence, text in texts}
    notices = {
        (licence, notice.format(name))
        for licence in names
        for name in names[licence]
        for notice in _NOTICES
    }
    spdx_headers = {
        (licence, f"SPDX-License-Identifier: {tag}") for licence, tag in tags
    }
    return sorted({*texts, *first_paragraphs, *titles.items(), *notices, *spdx_headers})
