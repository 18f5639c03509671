"""Templates for the standard text of common licenses and license notices.

Matching ignores case and punctuation. ``[[...]]`` marks optional text, ``<<a|b c>>`` matches one
of the alternatives, and ``<<name:n>>`` matches any 1 to n words. ``<<name:*>>`` is an unbounded
wildcard that matches up to the text that follows it. It stops if the words preceding it occur
again first, since those belong to another passage.
"""

from __future__ import annotations

# A name match only indicates a mention, not that the text is released under that license.
LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_GRANT_PREFIX = """[[This <<work|file|program|software|project|library|article>> is]]
<<licensed|licenced|released|distributed|published|available>> under [[the terms of]]
[[<<the|a>>]]"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice [[(including the next paragraph)]] shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
FOR A PARTICULAR PURPOSE AND <<NONINFRINGEMENT|NON-INFRINGEMENT>>. IN NO EVENT SHALL <<holders:*>>
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<holder:*>>
<<DISCLAIMS|DISCLAIM>> ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<holder:*>> BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: [[<<bullet:1>>]]
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. [[<<bullet:1>>]] Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """[[<<bullet:1>>]] Neither the name of <<holder:*>> nor the names of its
contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<holders:*>> "AS IS" AND ANY
<<EXPRESS|EXPRESSED>> OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<<holders:*>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License,
<<v.|version>> 2.0."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, [[either]] version {version}
[[of the License]] [[or (at your option) any later version]]"""

# The GNU licenses with their current versions.
_GNU = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU <<Lesser|Library>> General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)

# The Creative Commons licenses as (short code, full name) pairs.
_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

LICENSE_TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_GRANT_PREFIX} MIT <<License|Licence>>"),
    ("isc", _ISC),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("apache-2.0", f"{_GRANT_PREFIX} Apache License, <<Version 2.0|v2.0|2.0>>"),
    ("mpl-2.0", _MPL),
    ("unlicense", _UNLICENSE),
    ("cc0", f"{_GRANT_PREFIX} CC0 [[1.0]]"),
    (
        "all-rights-reserved",
        "[[Copyright <<year_and_holder:10>>]] All rights reserved.",
    ),
    *(
        (f"{label}-{version}", template)
        for label, name, versions in _GNU
        for version in versions
        for template in (
            _GNU_HEADER.format(name=name, version=version),
            f"{_GRANT_PREFIX} {name}, <<version {version}|v{version}>>",
        )
    ),
    *(
        (
            f"cc-{code}",
            f"{_GRANT_PREFIX} <<CC {code}|Creative Commons {name}>> <<1.0|2.0|2.5|3.0|4.0>>",
        )
        for code, name in _CREATIVE_COMMONS
    ),
)
