"""DuckDB SQL stating what the COCO flattening returns."""

COCO_IMAGES_SQL = """
SELECT doc_id, img.id AS coco_image_id, pos::INT AS pos, img.file_name AS file_name,
       img.width AS width, img.height AS height
FROM (
  SELECT doc_id, unnest(images) AS img, unnest(generate_series(0, len(images) - 1)) AS pos FROM coco_docs
)
QUALIFY row_number() OVER (PARTITION BY doc_id, img.id ORDER BY pos DESC) = 1
"""

CHECKED_ANNOTATIONS = f"""
SELECT a.doc_id, a.pos::INT AS pos, a.ann.id AS ann_id, a.ann.image_id AS coco_image_id,
       a.ann.category_id AS category_id, a.ok,
       CASE WHEN a.ok THEN a.ann.bbox[1] END AS bbox_x, CASE WHEN a.ok THEN a.ann.bbox[2] END AS bbox_y,
       CASE WHEN a.ok THEN a.ann.bbox[3] END AS bbox_w, CASE WHEN a.ok THEN a.ann.bbox[4] END AS bbox_h,
       i.file_name, i.coco_image_id IS NOT NULL AS listed
FROM (
  SELECT doc_id, ann, pos, coalesce(ann.bbox IS NOT NULL AND len(ann.bbox) = 4 AND list_count(ann.bbox) = 4, false) AS ok
  FROM (SELECT doc_id, unnest(annotations) AS ann, unnest(generate_series(0, len(annotations) - 1)) AS pos FROM coco_docs)
) a
LEFT JOIN ({COCO_IMAGES_SQL}) i ON i.doc_id = a.doc_id AND i.coco_image_id = a.ann.image_id
"""

COCO_ANNOTATIONS_SQL = f"""
SELECT doc_id, pos, ann_id, coco_image_id, category_id, bbox_x, bbox_y, bbox_w, bbox_h, ok AND listed AS valid
FROM ({CHECKED_ANNOTATIONS})
"""

ANNOTATIONS_BY_FILE_SQL = f"""
SELECT doc_id, file_name,
       (row_number() OVER (PARTITION BY doc_id, file_name ORDER BY pos) - 1)::INT AS seq,
       ann_id, category_id,
       round_even(bbox_x, 0)::INT AS x1, round_even(bbox_y, 0)::INT AS y1,
       round_even(bbox_x + bbox_w, 0)::INT AS x2, round_even(bbox_y + bbox_h, 0)::INT AS y2
FROM ({CHECKED_ANNOTATIONS}) WHERE ok AND listed
"""
