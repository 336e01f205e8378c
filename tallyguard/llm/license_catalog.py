"""Reference texts for common short licences and licence notices."""

from collections.abc import Iterator
from itertools import product

# Standard licence texts, without their copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

BSD_2_CLAUSE = "\n\n".join([_BSD_CONDITIONS, _BSD_DISCLAIMER])
BSD_3_CLAUSE = "\n\n".join([_BSD_CONDITIONS, _BSD_ENDORSEMENT, _BSD_DISCLAIMER])

# The opening paragraphs of the standard file headers of long licences.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

GPL_3_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version 3 of the License, or (at your option) any later version."""

GPL_2_HEADER = GPL_3_HEADER.replace("version 3", "version 2")
LGPL_3_HEADER = GPL_3_HEADER.replace("GNU General", "GNU Lesser General")
AGPL_3_HEADER = GPL_3_HEADER.replace("GNU General", "GNU Affero General")

MPL_2_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_2_CLAUSE,
    "BSD-3-Clause": BSD_3_CLAUSE,
    "Apache-2.0": APACHE_HEADER,
    "MPL-2.0": MPL_2_HEADER,
    "LGPL-3.0": LGPL_3_HEADER,
    "GPL-2.0": GPL_2_HEADER,
    "GPL-3.0": GPL_3_HEADER,
    "AGPL-3.0": AGPL_3_HEADER,
}

# Each licence's SPDX identifier, kind, and aliases.
_LICENSES = (
    ("MIT", "permissive", ["MIT License", "MIT License (MIT)"]),
    ("ISC", "permissive", ["ISC License"]),
    ("BSD-2-Clause", "permissive", ["BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", ["BSD 3-Clause License"]),
    ("Apache-2.0", "permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    ("CC0-1.0", "permissive", ["CC0 1.0 Universal"]),
    (
        "CC-BY-4.0",
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
    ),
    ("MPL-2.0", "copyleft", ["Mozilla Public License, Version 2.0"]),
    (
        "LGPL-3.0",
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
    ),
    ("GPL-2.0", "copyleft", ["GNU General Public License, version 2", "GPLv2"]),
    ("GPL-3.0", "copyleft", ["GNU General Public License, version 3", "GPLv3"]),
    (
        "AGPL-3.0",
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 License"],
    ),
    (
        "CC-BY-NC-4.0",
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4.0 License"],
    ),
    (
        "CC-BY-ND-4.0",
        "restricted",
        ["Creative Commons Attribution-NoDerivatives 4.0 License"],
    ),
)

KIND_BY_LICENSE = {identifier: kind for identifier, kind, _ in _LICENSES}

# The parts of a one-sentence notice, which ends with a licence's name.
_NOTICE_PARTS = (
    ("", "This work is", "This file is", "This project is", "This software is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "a", "the", "the terms of the"),
)


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``license, kind, text`` for each text variant that identifies a licence."""
    yield "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."
    for identifier, kind, names in _LICENSES:
        yield identifier, kind, f"SPDX-License-Identifier: {identifier}"
        for parts in product(*_NOTICE_PARTS, [identifier, *names]):
            yield identifier, kind, " ".join(parts)
        if identifier in _TEXTS:
            for title in ("", *names, *(f"The {name}" for name in names)):
                yield identifier, kind, f"{title}\n\n{_TEXTS[identifier]}"
