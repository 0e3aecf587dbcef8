"""Training data for the licence classifier: names, identifiers and standard wording of public licences."""

UNKNOWN = "unknown"
RESERVED = "all-rights-reserved"

# Common names for each licence family.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
    "Apache": ("Apache License", "Apache Software License", "Apache 2.0 License"),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-style license",
    ),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL License", "GPLv2", "GPLv3"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
    ),
    "MIT": ("MIT License", "Expat License"),
    "MPL": ("Mozilla Public License", "MPL 2.0"),
    "public-domain": ("CC0 1.0", "CC0 Public Domain Dedication", "Unlicense"),
}

# SPDX identifiers by licence family.
IDENTIFIERS = {
    "AGPL": "AGPL-3.0",
    "Apache": "Apache-2.0",
    "BSD": "BSD-3-Clause",
    "GPL": "GPL-2.0",
    "LGPL": "LGPL-2.1",
    "MIT": "MIT",
    "MPL": "MPL-2.0",
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)

# Excerpts from licence texts and their standard notices.
NOTICES = (
    *(
        (family, _GNU_NOTICE.format(NAMES[family][0]))
        for family in ("AGPL", "GPL", "LGPL")
    ),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    (
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("public-domain", "This work is dedicated to the public domain."),
    (RESERVED, "All rights reserved."),
    (RESERVED, "Alle Rechte vorbehalten."),
    (RESERVED, "Todos los derechos reservados."),
    (RESERVED, "Tous droits réservés."),
    (
        RESERVED,
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
)

# Format strings that add typical surrounding context to a licence name or notice.
NAME_FRAMES = (
    "{}",
    "License: {}",
    "Licensed under {} 4.0.",
    "Licensed under the {}, Version 2.0.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "This work is licensed under a {} 4.0 International License.",
    "Text is available under the {}; additional terms may apply.",
    "Distributed under the terms of the {}. See the LICENSE file for details.",
    "Copyright (c) the authors. All rights reserved. Use of this source code is governed by the {}.",
)
NOTICE_FRAMES = (
    "{}",
    "Copyright (c) the authors. {}",
    "{} See the website for details.",
)

# Synthetic sentences that share vocabulary with licences but do not grant any known licence.
HARD_NEGATIVES = (
    "She lost her driving license and had to apply for a copy.",
    "He studied at MIT and later worked on free software.",
    "Wir gehen mit dem Hund und mit den Kindern spazieren.",
    "The Apache web server was upgraded to version 2.4.",
    "The museum is open to the general public, free of charge.",
    "A gnu is a large antelope, and the lesser kudu is a smaller one.",
    "All seats are reserved, and all guests have equal rights.",
    "The House of Commons praised the creative work of the library.",
    "Mozilla released a new version of its browser for BSD.",
    "Please cc the authors; the attribution of the painting is in doubt.",
    "Permission to use the public road is granted under the following conditions.",
    "The domain name is subject to the terms of the registry.",
    "The bar is licensed to sell wine without restriction.",
)
OTHER_LICENCES = (
    "Example Corporation License",
    "Community Public License",
    "End User License Agreement",
    "license",
)

# Stop words. N-grams consisting only of stop words, single letters and numbers are not used as features.
FUNCTION_WORDS = """all an and any are as at be by can dem den for had have he her if in into is it its los may no not
    of on one or she that the this to und was with you your""".split()
