"""Public licence texts and standard notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2_CLAUSE = f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}"
BSD_3_CLAUSE = f"{BSD_CONDITIONS}\n\n{BSD_NO_ENDORSEMENT}\n\n{BSD_DISCLAIMER}"

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "MIT": (MIT, f"MIT License\n{MIT}", f"The MIT License (MIT)\n{MIT}"),
    "ISC": (ISC, f"ISC License\n{ISC}"),
    "BSD-2-Clause": (BSD_2_CLAUSE, f"BSD 2-Clause License\n{BSD_2_CLAUSE}"),
    "BSD-3-Clause": (BSD_3_CLAUSE, f"BSD 3-Clause License\n{BSD_3_CLAUSE}"),
    "Zlib": (ZLIB, f"zlib License\n{ZLIB}"),
    "Apache-2.0": (APACHE_HEADER,),
    "MPL-2.0": (MOZILLA_HEADER,),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
}

# Long licences are stored only as the prefix, size in bytes and SHA-256 digest of their canonical form. The Apache
# licence has three variants: with its appendix, without it, and without both the appendix and the closing line. If
# canonicalisation changes, regenerate these from the published texts with ``licenses.build_catalogue``.
LICENSE_DIGESTS = (
    (
        "Apache-2.0",
        "apachelice",
        8_277,
        "cb3fccef5e9104de44a4776a1ba44a6cbe322f4da37d0082142ad9791ab751b5",
    ),
    (
        "Apache-2.0",
        "apachelice",
        7_432,
        "e801bfaaebbeff6ff08c7523eb45f9384b88fa8f7ad1e0a0d695b120efc460a3",
    ),
    (
        "Apache-2.0",
        "apachelice",
        7_409,
        "84c24b0f9bcc682a6aba27280c8ac409db43da67aa3760bb4e88c8bd0eef2b44",
    ),
    (
        "CC0-1.0",
        "creativeco",
        5_601,
        "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea",
    ),
    (
        "GFDL-1.3",
        "gnufreedoc",
        18_271,
        "bcea486508fbf96b3b475e252765c55517c226acf19898785425506be6025ad5",
    ),
    (
        "GPL-2.0",
        "gnugeneral",
        14_130,
        "d2be94ba95883abd38fe7eea1febdcb57d57a5cdc2778990d8a4f55d52366ac8",
    ),
    (
        "GPL-3.0",
        "gnugeneral",
        27_709,
        "9e9e5510eaee48b97e61778eb314cab34e602482df3e76432cc2f069b3710e81",
    ),
    (
        "LGPL-2.1",
        "gnulesserg",
        20_805,
        "efe88b12c5491bfde66927c6b595fb34173ac9713fa8e2a4f8537d46f5d24629",
    ),
    (
        "LGPL-3.0",
        "gnulesserg",
        5_865,
        "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59",
    ),
    (
        "MPL-1.1",
        "mozillapub",
        18_668,
        "4d35cafedadb98fe890363e1908eac9a3463059d4d42613938b05298f78b01a1",
    ),
    (
        "MPL-2.0",
        "mozillapub",
        11_908,
        "b24714596a69083f1f3e63f64a5da35067e7fdbd87298dae0367c7a9f035d298",
    ),
)

# The name and version of each GNU licence, as written in source file headers.
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Aliases used for each licence in notices, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}

# The parts of a one-line notice, such as "This work is licensed under the MIT License".
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = ("licensed under", "released under", "distributed under")
NOTICE_ARTICLES = ("", "the", "a", "the terms of the")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for every built-in licence text and notice."""
    for spdx_id, texts in LICENSE_TEXTS.items():
        yield from ((spdx_id, text) for text in texts)
    for spdx_id, (name, version) in GNU_LICENSES.items():
        for work in ("program", "library", "file"):
            yield spdx_id, GNU_HEADER.format(work=work, name=name, version=version)
    prefixes = [
        f"{subject} {verb} {article}"
        for subject in NOTICE_SUBJECTS
        for verb in NOTICE_VERBS
        for article in NOTICE_ARTICLES
    ]
    for spdx_id, names in LICENSE_NAMES.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        yield from (
            (spdx_id, f"{prefix} {name}")
            for name in (spdx_id, *names)
            for prefix in prefixes
        )
