"""DataFrame-to-DataFrame transformations.

Purchases: ``purchases`` filters invoice lines, ``popularity`` counts and ranks, ``trends`` and ``scopes`` aggregate
over time and overlapping groups, ``sketches`` computes approximate counts, ``baskets`` finds co-purchased products and
``offers`` selects products to recommend.

Points: ``points`` prepares the input; ``nearest`` (with ``small_centers`` and ``regions``), ``grid`` and ``pairs``
implement distance joins; ``balls`` and ``components`` (with ``districts``) analyze neighborhoods; ``traversal``,
``cover``, ``nets`` and ``kcenter`` select centers; ``objective`` and ``planning`` evaluate them.

Shared: ``skew`` handles skewed joins, ``ranking`` ranks large groups, and ``grouped`` and ``blocks`` apply NumPy
functions.

Points have a unique ``point_id`` (bigint), which defines their order and breaks ties, and ``features``
(array<double>), validated by ``points.valid_points``. Centers have ``center_id`` and ``features``.
Operators that take ``keys`` process each combination of key values independently; rows with a null key belong
to no group. Operators that solve whole groups (traversals, coresets, k-center, initial radius, diameter)
validate the features themselves and are fastest on unvalidated input.
"""
