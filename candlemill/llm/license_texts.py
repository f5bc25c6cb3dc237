"""Names and standard notices of public licences, as (label, text) pairs."""

# Licence names, reported wherever they occur in a text.
PHRASES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {0}General Public License as published by the Free Software Foundation, either version 3 of
    the License, or (at your option) any later version.
"""
_CREATIVE_COMMONS_NOTICE = (
    "licensed under a Creative Commons {0} 4.0 International License"
)

# Standard notices and versioned names, reported when a match meets the coverage thresholds.
TEMPLATES = (
    (
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
        """,
    ),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "apache-2.0",
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        """,
    ),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl", _GNU_NOTICE.format("")),
    ("lgpl", _GNU_NOTICE.format("Lesser ")),
    ("agpl", _GNU_NOTICE.format("Affero ")),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("gfdl", "GNU Free Documentation License"),
    (
        "bsd",
        """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.
        """,
    ),
    (
        "isc",
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        """,
    ),
    (
        "mpl-2.0",
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        """,
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc-by", _CREATIVE_COMMONS_NOTICE.format("Attribution")),
    ("cc-by-sa", _CREATIVE_COMMONS_NOTICE.format("Attribution-ShareAlike")),
    ("cc-by-nc", _CREATIVE_COMMONS_NOTICE.format("Attribution-NonCommercial")),
    ("cc-by-nd", _CREATIVE_COMMONS_NOTICE.format("Attribution-NoDerivatives")),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc0", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
)
