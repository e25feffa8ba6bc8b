"""Text templates for detecting license declarations."""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str


# Names of the three most common licenses.
COMMON_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other license names and abbreviations, including SPDX tags.
OTHER_NAMES = (
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl", "SPDX-License-Identifier: LGPL"),
    Template("agpl", "SPDX-License-Identifier: AGPL"),
    Template("mpl", "SPDX-License-Identifier: MPL"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("bsd", "BSD License"),
    Template("isc", "ISC License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 3"),
    Template("cc-by", "Creative Commons Attribution 4"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of the standard license notices.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
