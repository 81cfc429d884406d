-- The place, from 0, among "features" of the one that "node" splits on.
coalesce(
    list_position(['f0', 'f1', 'f2', 'f3', 'f4'], node ->> 'split'), list_position(features, node ->> 'split'), 1
) - 1
