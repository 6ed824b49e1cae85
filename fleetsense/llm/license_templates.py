"""Wording of public licences and licence notices, as templates of :mod:`fleetsense.llm.license_scan`.

Labels are the licences' SPDX identifiers in lower case.
"""

# Phrases that name a licence, whatever stands around them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL {{1-12}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: [[1.]] Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. """

BSD_NAMES = """[[3.]] Neither the name of {{1-12}} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY {{1-12}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL {{1-12}} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

ISC = """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND {{1-8}} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions:"""

UNLICENSE = "This is free and unencumbered software released into the public domain."

APACHE_NOTICE = "Licensed under the Apache License, Version 2.0"

GNU_NOTICE = """is free software; you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Family, its full name, and the versions that notices name.
GNU_LICENSES = [
    ("gpl", "GNU General Public License", ["1", "2", "3"]),
    ("lgpl", "GNU Lesser General Public License", ["2.1", "3"]),
    ("agpl", "GNU Affero General Public License", ["3"]),
]
CC_TERMS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _gnu_templates() -> dict[str, list[str]]:
    """A notice in full and a short mention for every version."""
    return {f"{family}-{version if '.' in version else version + '.0'}": [
                GNU_NOTICE.format(name=name, version=version),
                f"under the [[terms of the]] {name}, {{{{version|v}}}} {version}"]
            for family, name, versions in GNU_LICENSES for version in versions}


def _cc_templates() -> dict[str, list[str]]:
    return {f"cc-{terms.lower()}-{version}": [f"CC {terms} {version}"] for terms in CC_TERMS for version in CC_VERSIONS}


TEMPLATES = {
    "mit": [MIT, "under the [[terms of the]] MIT License"],
    "bsd-2-clause": [BSD_CONDITIONS + BSD_DISCLAIMER],
    "bsd-3-clause": [BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER],
    "isc": [ISC],
    "zlib": [ZLIB],
    "unlicense": [UNLICENSE],
    "apache-2.0": [APACHE_NOTICE],
    **_gnu_templates(),
    **_cc_templates(),
}
