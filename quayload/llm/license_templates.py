"""Standard declaration templates for common licenses, named by SPDX identifier where one exists."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license declaration template. ``form`` distinguishes templates for the same license."""

    license: str
    form: str
    text: str


# Case-insensitive keywords that locate candidate declarations. Every template must contain at least one.
LICENSE_KEYWORDS = ("licen", "rights", "permission", "redistribut", "public domain")

# Adding or removing one of these words, or a number, changes which license is declared or whether it applies.
DISTINGUISHING_WORDS = frozenset(
    "not no non never except without lesser affero library later only "
    "nc nd sa noncommercial noderivatives sharealike commercial".split()
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    Template("MIT", "notice", "Released under the MIT License."),
    Template("MIT", "grant", _MIT),
    Template("ISC", "grant", _ISC),
    Template("BSD-2-Clause", "grant", _BSD_2),
    Template("BSD-3-Clause", "grant", _BSD_3),
    Template("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."),
    Template("Apache-2.0", "header", _APACHE),
    Template("MPL-2.0", "header", _MPL),
    *(
        Template(
            spdx,
            "notice",
            f"This work is licensed under the {name}, version {version}.",
        )
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        Template(f"{spdx}-or-later", "header", _GNU.format(name=name, version=version))
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        Template(f"CC-{terms}-4.0", "notice", f"Licensed under CC {terms} 4.0.")
        for terms, _ in _CREATIVE_COMMONS
    ),
    *(
        Template(
            f"CC-{terms}-4.0",
            "statement",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
        for terms, name in _CREATIVE_COMMONS
    ),
    Template("CC0-1.0", "notice", "Dedicated to the public domain under CC0 1.0."),
    Template(
        "Unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("All-Rights-Reserved", "notice", "All rights reserved."),
)
