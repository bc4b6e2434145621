"""Default licence notice and text templates, and a loader for custom templates."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a licence. A matching passage must contain every word in ``must_name``."""

    license: str
    category: str
    text: str
    must_name: str = ""


# Prefixes of one-line licence notices.
_NOTICE_OPENINGS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

# Maps (SPDX identifier, category) to the licence names used in notices.
_LICENSE_NAMES = {
    ("MIT", "permissive"): ["the MIT License"],
    ("Apache-2.0", "permissive"): [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ],
    ("BSD-2-Clause", "permissive"): ["the BSD 2-Clause License"],
    ("BSD-3-Clause", "permissive"): ["the BSD 3-Clause License"],
    ("ISC", "permissive"): ["the ISC License"],
    ("CC-BY-4.0", "permissive"): ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    ("CC0-1.0", "public domain"): ["CC0 1.0"],
    ("MPL-2.0", "copyleft"): ["the Mozilla Public License, version 2.0"],
    ("EPL-2.0", "copyleft"): ["the Eclipse Public License 2.0"],
    ("GPL-2.0", "copyleft"): ["the GNU General Public License, version 2"],
    ("GPL-3.0", "copyleft"): ["the GNU General Public License, version 3"],
    ("LGPL-2.1", "copyleft"): ["the GNU Lesser General Public License, version 2.1"],
    ("LGPL-3.0", "copyleft"): ["the GNU Lesser General Public License, version 3"],
    ("AGPL-3.0", "copyleft"): ["the GNU Affero General Public License, version 3"],
    ("CC-BY-SA-4.0", "copyleft"): [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ],
    ("CC-BY-ND-4.0", "restricted"): [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    ("CC-BY-NC-4.0", "restricted"): [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    ("CC-BY-NC-SA-4.0", "restricted"): ["CC BY-NC-SA 4.0"],
    ("CC-BY-NC-ND-4.0", "restricted"): ["CC BY-NC-ND 4.0"],
}

# Standard texts of short licences, and the standard file headers of longer ones.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_OLD_MOZILLA_HEADER = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License.
"""

_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

_GNU_DOCUMENT_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {version} or any later version published by the Free Software Foundation
"""

_UNLICENSE_OPENING = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
"""

# Values of the _GNU_HEADER placeholders (work, kind, version) for each GNU licence.
_GNU_LICENSES = {
    "GPL-1.0": ("program", "General", "1"),
    "GPL-2.0": ("program", "General", "2"),
    "GPL-3.0": ("program", "General", "3"),
    "LGPL-2.0": ("library", "Library General", "2"),
    "LGPL-2.1": ("library", "Lesser General", "2.1"),
    "LGPL-3.0": ("program", "Lesser General", "3"),
    "AGPL-3.0": ("program", "Affero General", "3"),
}

TEMPLATES = (
    *(
        LicenseTemplate(
            spdx_id,
            category,
            f"{prefix} {name}",
            name.removeprefix("the ").removeprefix("a "),
        )
        for (spdx_id, category), names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_OPENINGS
    ),
    *(
        LicenseTemplate(
            spdx_id, category, f"SPDX-License-Identifier: {spdx_id}", spdx_id
        )
        for spdx_id, category in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(
            spdx_id,
            "copyleft",
            _GNU_HEADER.format(work=work, kind=kind, version=version),
            f"{kind} {version}",
        )
        for spdx_id, (work, kind, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(
            f"GFDL-{version}",
            "copyleft",
            _GNU_DOCUMENT_HEADER.format(version=version),
            version,
        )
        for version in ("1.2", "1.3")
    ),
    LicenseTemplate("MIT", "permissive", MIT_TEXT),
    LicenseTemplate("ISC", "permissive", _ISC_TEXT),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", _BSD_CONDITIONS + _BSD_THIRD_CONDITION, "endorse"
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_HEADER),
    LicenseTemplate("MPL-1.1", "copyleft", _OLD_MOZILLA_HEADER, "Mozilla 1.1"),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_HEADER),
    LicenseTemplate("Unlicense", "public domain", _UNLICENSE_OPENING),
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved"),
)


def read_templates(directory: str) -> list[LicenseTemplate]:
    """Load a template from each ``<licence>.txt`` file in a local directory on the submitting machine.

    The category is looked up in the default templates, falling back to ``unknown``.
    """
    categories = {template.license: template.category for template in TEMPLATES}
    files = sorted(path for path in Path(directory).iterdir() if path.suffix == ".txt")
    return [
        LicenseTemplate(
            file.stem, categories.get(file.stem, "unknown"), file.read_text("utf-8")
        )
        for file in files
    ]
