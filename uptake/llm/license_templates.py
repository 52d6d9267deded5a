"""Public notice templates for the license scan. Words in braces are required key phrases."""

# Phrases that assign a label wherever their words appear consecutively.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, template) pairs: each license's usual one-line statement and the start of its standard notice.
NOTICES = (
    ("agpl", "licensed under the GNU {Affero General Public License}"),
    (
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU {Affero General"
        " Public License} as published by the Free Software Foundation",
    ),
    ("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    ("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    ("apache-2.0", "{apache.org/licenses/LICENSE-2.0}"),
    (
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("bsd", "{SPDX-License-Identifier: BSD}"),
    ("bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    ("cc-by", "licensed under a {Creative Commons Attribution}"),
    ("cc-by", "{creativecommons.org/licenses/by}"),
    ("cc-by-nc", "{CC BY-NC}"),
    ("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    ("cc-by-nd", "{CC BY-ND}"),
    ("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    ("cc-by-sa", "{CC BY-SA}"),
    ("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    ("cc0", "{CC0 1.0} Universal"),
    (
        "cc0",
        "has {waived all copyright} and related or neighboring rights to this work",
    ),
    ("epl", "made available under the terms of the {Eclipse Public License}"),
    (
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU {Free Documentation License}",
    ),
    ("gpl", "{SPDX-License-Identifier: GPL}"),
    ("gpl-2.0", "under the {GNU General Public License}, {version 2}"),
    (
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software"
        " Foundation; either {version 2} of the License",
    ),
    ("gpl-3.0", "under the {GNU General Public License}, {version 3}"),
    (
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software"
        " Foundation, either {version 3} of the License",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with"
        " or without fee} is hereby granted",
    ),
    ("lgpl", "under the GNU {Lesser General Public License}"),
    ("lgpl", "{SPDX-License-Identifier: LGPL}"),
    ("mit", "under the {MIT License}"),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " {without restriction}",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    (
        "zlib",
        "The origin of this software {must not be misrepresented}; you must not claim that you"
        " wrote the original software",
    ),
)
