"""Wording of common licenses, in template markup.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose words that may be left out, and
``<<var;words=1-12>>`` stands for one to twelve words of any kind. Punctuation, case and line
breaks do not count.
"""

from __future__ import annotations

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution. """
_GNU = "Public License<<beginOptional>> as published by the Free Software Foundation<<endOptional>><<beginOptional>>; either<<endOptional>> version "

# Label and wording; a label may have several.
LICENSES = (
    ("mit", "under the terms of the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
<<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;words=1-12>> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("isc", """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2", _BSD + "THIS SOFTWARE IS PROVIDED BY"),
    ("bsd-3", _BSD + """<<beginOptional>>3.<<endOptional>> Neither the name of <<var;words=1-12>> may be used to endorse or promote
products derived from this software without specific prior written permission."""),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use <<var;words=1-6>> except in
compliance with the License."""),
    ("gpl-2", "GNU General " + _GNU + "2"),
    ("gpl-3", "GNU General " + _GNU + "3"),
    ("lgpl-2.1", "GNU Lesser General " + _GNU + "2.1"),
    ("lgpl-3", "GNU Lesser General " + _GNU + "3"),
    ("agpl-3", "GNU Affero General " + _GNU + "3"),
    ("mpl-2", "Mozilla Public License, <<beginOptional>>v.<<endOptional>><<beginOptional>>version<<endOptional>> 2.0"),
    ("cc-by", "Creative Commons Attribution <<var;words=0-3>> License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc0", "CC0 1.0 Universal"),
    ("unlicense", "free and unencumbered software released into the public domain"),
)
