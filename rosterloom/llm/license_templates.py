"""Wording of licence notices and of the headings of licence texts, by SPDX identifier."""

#: Each GNU licence's name, version, and the date in its heading.
_GNU = {
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}

#: The Creative Commons licences, by the short form of their terms.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_BEGINNING = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:"""

TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD_BEGINNING),
    ("BSD-2-Clause", """
        the following disclaimer in the documentation and/or other materials provided with the distribution.
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"""),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", _BSD_BEGINNING),
    ("BSD-3-Clause", """
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""),
    ("ISC", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-2.0", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((license, text) for license, (name, version, date) in _GNU.items() for text in (
        f"This work is licensed under the GNU {name} Public License, version {version}",
        f"GNU {name} Public License Version {version}, {date}",
        f"""
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
        Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
        option) any later version.""")),
    *((f"CC-{terms}-4.0", text) for terms, name in _CREATIVE_COMMONS.items() for text in (
        f"Licensed under CC {terms} 4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
        f"Creative Commons {name} 4.0 International Public License")),
]
