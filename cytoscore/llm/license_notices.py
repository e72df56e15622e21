"""Notice templates for each licence family, and hard negatives for training the classifier."""

# Standard notices and opening sentences of public licences. Numbers are ignored when matching.
TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
        "Licensed under the AGPL",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache 2.0 license",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "Artistic": (
        "Licensed under the Artistic License",
        "you can redistribute it and/or modify it under the terms of the Artistic License",
        "SPDX-License-Identifier: Artistic-2.0",
    ),
    "Boost": (
        "Licensed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a "
        "copy of the software and accompanying documentation covered by this license",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "BSD": (
        "Licensed under the BSD License",
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "Licensed under a Creative Commons Attribution 4.0 International License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under the Creative Commons Attribution-ShareAlike License",
        "Licensed under the Creative Commons Attribution-Share Alike 3.0 license",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "CDDL": (
        "Licensed under the Common Development and Distribution License",
        "The contents of this file are subject to the terms of the Common Development and "
        "Distribution License",
        "SPDX-License-Identifier: CDDL-1.0",
    ),
    "EPL": (
        "Licensed under the Eclipse Public License",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "GFDL": (
        "Licensed under the GNU Free Documentation License",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
        "SPDX-License-Identifier: GFDL-1.3",
    ),
    "GPL": (
        "Licensed under the GNU General Public License",
        "Licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        "Licensed under the GPL",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
        "Licensed under the GNU Library General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Library General "
        "Public License as published by the Free Software Foundation",
        "Licensed under the LGPL",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "MIT": (
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "OFL": (
        "Licensed under the SIL Open Font License, Version 1.1",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font "
        "Software, to use, study, copy, merge, embed, modify, redistribute, and sell",
        "SPDX-License-Identifier: OFL-1.1",
    ),
    "Zlib": (
        "Licensed under the zlib License",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        "SPDX-License-Identifier: Zlib",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "have dedicated all copyright and related and neighboring rights to this software to the "
        "public domain worldwide",
        "Licensed under CC0 1.0",
        "SPDX-License-Identifier: CC0-1.0",
        "SPDX-License-Identifier: Unlicense",
    ),
}

# Interchangeable variants of a notice's opening "Licensed under".
GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Published under",
    "Available under",
    "Licensed under the terms of",
    "Distributed under the terms of",
)

# Phrases that commonly precede a notice.
NOTICE_PREFIXES = (
    "This work is",
    "This project is",
    "This software is",
    "The text is",
    "Copyright (c) 2020 the authors.",
    "This program is free software:",
)

# Sentences that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = (
    "She studied at MIT and lost her driving license there",
    "The Apache server is running version 2.4",
    "The pub is licensed under the terms of the local act",
    "The prisoner was released under the terms of the agreement",
    "The museum is open to the general public free of charge",
    "All seats are reserved, and all rights of way are marked",
    "The gnu is a lesser known antelope",
    "Sent with a cc by the creative department of the House of Commons",
    "The file is available under the second tab",
    "Permission is granted to any person with a fishing license",
    "This work is published by the foundation",
    "The source code of this software may not be in the public folder",
    "Mozilla released version 3 of the browser for BSD",
    "Er kam mit dem Zug",
)
