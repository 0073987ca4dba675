"""Handwritten code, config and prose samples, with each secret marked «like this».

All credentials here are fake test data.
"""

FILES = [
    """import os
from getpass import getpass

DEBUG = False
SECRET_KEY = '«k9#mz(2w@x!r7&v_q4^e+b8t$u1*ha6d»'
ALLOWED_HOSTS = ["web01.internal", "10.0.3.17"]
TIME_FORMAT = "%Y-%m-%dT%H:%M:%S"

def connect(user, password=None, retries=3):
    password = password or getpass("Password: ")
    return psycopg2.connect(host="db2", user=user, password="«Tr0ub4dor&3»", sslmode="verify-full")

legacy_pwd = "«hunter2!x»"
headers = {"X-Api-Key": "«Qm7vT2xLp9Rk4WzN8cYb3HdF6sJa»", "Accept": "application/vnd.api+json"}
for key, value in sorted(headers.items()):
    print(f"{key:>12}: {value[:4]}...")
""",
    """# Staging
NODE_ENV=production
PORT=8080
DB_PASS=«m00nL1ght#77»
REDIS_URL=redis://cache:«w8Kq2Zr5»@redis-01.svc.local:6379/0
MAIL_PASSWORD='«Blue$ky_2019»'
S3_BUCKET=assets-eu-west-1
STORAGE_SECRET_ACCESS_KEY=«h3Gq/9TzVb1LmX0pRw7+Ke5NcYd2UsJf8AoB4iZx»
JWT_ALGORITHM=HS256
ADMIN_PW=«letmein99»
SESSION_PASSWORD=${VAULT_SESSION_PASSWORD}
""",
    """services:
  db:
    image: mariadb:10.11.6-jammy
    environment:
      MARIADB_ROOT_PASSWORD: «r00t%Pa55^word»
      MARIADB_PASSWORD_FILE: /run/secrets/db_password
    volumes: ["./data/mysql8:/var/lib/mysql"]
  broker:
    command: --listen 0.0.0.0:5672 --user ops --password «Gr@nite-42»
    labels: {tier: backend2, build: 2024.03.1-SNAPSHOT}
""",
    """{"name":"uploader","version":"3.10.2","auth":{"user":"ci-bot7","password":"«n0t;So,Easy!»"},
"clientSecret":"«Zx8Q~4mLr.Tb7_Kp2vWn9-HsYc5Jd1FgA6e»",
"tenantId":"3f2b8c1e-77aa-4d0e-9c55-0b1f6e2d9a44",
"engines":{"node":">=18.17.0"},"main":"dist/index.es2020.js"}
""",
    """Hi Sam,

the guest wifi password is «Coffee&Cake22» until Friday. Room B12 has the new ThinkPad X1s, with
Windows11 and Office365. I reset your password to «Wint3r!2025», so please change it. If the build
asks for a token, paste «tk_4Nf8Qw1ZrX6bLm3Vy9Ks2Hd7Pj5C» and press OK. The key is RSA2048, and
invoice INV-2024-00317 was paid on 14-Feb-2024. Never share your password with anyone!
""",
    """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE html PUBLIC "-//W3C//DTD XHTML 1.0 Strict//EN" "http://www.w3.org/TR/xhtml1/DTD/x.dtd">
<server id="nexus3"><username>deploy</username><password>«D3pl0y*Me»</password></server>
<add name="Main" connectionString="Server=sql01;Database=Shop2;Uid=sa;Pwd=«Sql!Adm1n»;" />
<input type="password" name="password2" placeholder="Password" maxlength="64">
""",
    """public final class Base64Codec implements Codec<byte[]> {
    static final String DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/";
    private static final long MASK = 0x7FFFFFFFFFFFFFFFL;
    private static final String KEYSTORE_PASSWORD = "«chang3it?now»";
    // ========================================================
    Cipher cipher = Cipher.getInstance("AES/CBC/PKCS5Padding");
    String apiToken = "«7Hs2Kd9Lq4Xv1Bn6Mz3Rw8Tc5Yp0Gf»";
    if (token == JsonToken.VALUE_NUMBER_INT) { return Double.POSITIVE_INFINITY; }
}
""",
    """#!/bin/sh
export PGPASSWORD=«s3cr3t@pg»
curl -fsSL -H "Authorization: Bearer «Lk3j9Xq2Vb7Nm1Zc5Tr8Wy4Hp6Fd0SgA»" https://api.example/v2/
tar -xzf openssl-3.0.13-linux-x86_64.tar.gz -C /opt && chmod 0755 /opt/bin/*
sed -e 's/[A-Za-z0-9_]\\+=//g' "$1" | awk '{print $2}' >/dev/null 2>&1
read -s -p "Password: " PASSWORD; mysql --password="$PASSWORD" shop2024
""",
]
