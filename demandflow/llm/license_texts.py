"""Default templates for the licence scanner: public licence names, notices and texts."""

from typing import Literal, NamedTuple


class Template(NamedTuple):
    """Wording that identifies a licence. A ``name`` must match word for word; a ``text`` allows fuzzy matches."""

    label: str
    kind: Literal["name", "text"]
    wording: str


# Names and identifiers for each licence.
_NAMES = {
    "agpl-3": [
        "GNU Affero General Public License version 3",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": [
        "Apache License Version 2",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd-2-clause": ["BSD 2-Clause"],
    "bsd-3-clause": ["BSD 3-Clause"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution 3.0",
    ],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl-2": [
        "GNU General Public License version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3": [
        "GNU General Public License version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "isc": ["under the ISC License", "SPDX-License-Identifier: ISC"],
    "lgpl-2.1": [
        "GNU Lesser General Public License version 2.1",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "lgpl-3": [
        "GNU Lesser General Public License version 3",
        "SPDX-License-Identifier: LGPL-3.0",
    ],
    "mit": ["under the MIT License", "SPDX-License-Identifier: MIT"],
    "mpl-2": ["Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {family} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {family} Public License for more details.
"""

_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# The text of each short licence, and the standard notice of each long one.
TEXTS = {
    "agpl-3": _GNU_NOTICE.format(work="program", family="Affero General", version="3"),
    "apache-2": _APACHE_NOTICE,
    "bsd-2-clause": _BSD.format(third_clause=""),
    "bsd-3-clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "gpl-2": _GNU_NOTICE.format(work="program", family="General", version="2"),
    "gpl-3": _GNU_NOTICE.format(work="program", family="General", version="3"),
    "isc": _ISC,
    "lgpl-2.1": _GNU_NOTICE.format(
        work="library", family="Lesser General", version="2.1"
    ),
    "lgpl-3": _GNU_NOTICE.format(work="library", family="Lesser General", version="3"),
    "mit": _MIT,
    "mpl-2": _MOZILLA_NOTICE,
    "unlicense": _UNLICENSE,
}

TEMPLATES = (
    *(
        Template(label, "name", name)
        for label, names in _NAMES.items()
        for name in names
    ),
    *(Template(label, "text", text) for label, text in TEXTS.items()),
)
