"""Known licence sentences, names of licences, and the ordered rules that tell licences by them."""

# Identifiers of licence sentences.  A sentence is compared in lower case, with every run of other
# characters than letters and digits as one space.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-foundation": 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License");',
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-copy-at": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "gpl-warranty": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "either-2": "either version 2 of the License, or (at your option) any later version.",
    "either-2.1": "either version 2.1 of the License, or (at your option) any later version.",
    "either-3": "either version 3 of the License, or (at your option) any later version.",
    "version-2": "version 2 of the License.",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-title-at": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mit-title": "MIT License",
    "mit-title-the": "The MIT License (MIT)",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waiver": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
}

# The terms that GNU licences share, with the version in the same sentence or in the next.
_TERMS = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_LATER = "{}, either version {} of the License, or (at your option) any later version."
_GNU = {"gpl": "General Public License", "lgpl": "Lesser General Public License", "agpl": "Affero General Public License"}
SENTENCES |= {f"{short}-terms": _TERMS.format(name) for short, name in _GNU.items()}
SENTENCES |= {
    f"{short}{version}-later": _LATER.format(_TERMS.format(_GNU[short]), version)
    for short, version in (("gpl", "2"), ("lgpl", "2.1"), ("lgpl", "3"), ("agpl", "3"))
}

# Names of licences in short forms such as "licensed under ..." and "SPDX-License-Identifier: ...", without words
# like "the", "license" and "version", and without the zero of a version.
NAMES = {
    "Apache-2.0": ["apache 2", "apache software 2", "asl 2"],
    "MIT": ["mit", "mit mit", "expat"],
    "ISC": ["isc"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"],
    "MPL-2.0": ["mpl 2", "mozilla public 2", "mozilla public 2 mpl 2"],
    "EPL-2.0": ["epl 2", "eclipse public 2"],
    "BSL-1.0": ["bsl 1", "boost software 1"],
    "Zlib": ["zlib"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0", "cc0 1", "cc0 1 universal", "creative commons zero 1 universal"],
}
for _short, _long, _version in (("GPL", "general public", "2.0"), ("GPL", "general public", "3.0"), ("LGPL", "lesser general public", "2.1"), ("LGPL", "lesser general public", "3.0"), ("AGPL", "affero general public", "3.0")):
    _forms = [f"{name} {_version.removesuffix('.0').replace('.', ' ')}" for name in (_short.lower(), _long)]
    NAMES[f"{_short}-{_version}-only"] = [form + end for form in _forms for end in ("", " only")]
    NAMES[f"{_short}-{_version}-or-later"] = [form + end for form in _forms for end in (" or later", " or any later", " or at your option any later")]
for _short, _long in (("BY", ""), ("BY-SA", " sharealike"), ("BY-NC", " noncommercial"), ("BY-ND", " noderivatives"), ("BY-NC-SA", " noncommercial sharealike"), ("BY-NC-ND", " noncommercial noderivatives")):
    for _version in "34":
        NAMES[f"CC-{_short}-{_version}.0"] = [f"cc {_short.lower().replace('-', ' ')} {_version}", f"creative commons attribution{_long} {_version}"]

# Rules by rank: of two rules that begin at the same sentence, the earlier one counts.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-foundation",)),
    ("Apache-2.0", ("apache-short",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-title",)),
    ("BSL-1.0", ("boost-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-short",)),
    ("CC-BY-4.0", ("cc-by-short",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-short",)),
    ("GPL-2.0-only", ("gpl2-only",)),
    ("GPL-2.0-or-later", ("gpl-terms", "either-2")),
    ("GPL-2.0-only", ("gpl-terms", "version-2")),
    ("GPL-3.0-or-later", ("gpl-terms", "either-3")),
    ("LGPL-2.1-or-later", ("lgpl-terms", "either-2.1")),
    ("LGPL-3.0-or-later", ("lgpl-terms", "either-3")),
    ("AGPL-3.0-or-later", ("agpl-terms", "either-3")),
    ("GPL-2.0-or-later", ("gpl2-later",)),
    ("LGPL-2.1-or-later", ("lgpl2.1-later",)),
    ("LGPL-3.0-or-later", ("lgpl3-later",)),
    ("AGPL-3.0-or-later", ("agpl3-later",)),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.1-only", ("lgpl2.1-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("Apache-2.0", ("apache-title",)),
    ("Apache-2.0", ("apache-title-at",)),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-title-the",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("Unlicense", ("unlicense-free",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
    *((name, (f"named {name}",)) for name in NAMES),
)
